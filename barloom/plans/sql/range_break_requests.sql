SELECT request_id, count(*) FILTER (included) AS total_days_evaluated,
    count(*) FILTER (exclusion_reason = 'MISSING_EXCEEDS_TOLERANCE') AS excluded_missing,
    count(*) FILTER (exclusion_reason = 'NO_DATA') AS excluded_no_data,
    count(*) FILTER (up) AS break_up_count, count(*) FILTER (down) AS break_down_count,
    count(*) FILTER (up AND down) AS break_both_count,
    count(*) FILTER (included AND NOT up AND NOT down) AS no_break_count,
    count(*) FILTER (breached) AS breached_count, 100 * breached_count / nullif(total_days_evaluated, 0) AS breached_pct
FROM {{check_analysis_requests}} LEFT JOIN {{request_breaks}} USING (request_id)
WHERE error_code IS NULL
GROUP BY request_id

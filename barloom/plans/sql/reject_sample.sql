WITH records AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no FROM {{validate_bars}}
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no))::INT AS issue_no, line_no, record_no,
    reject_reason, count(*) OVER (PARTITION BY file_id) AS total_issues,
    greatest(total_issues - 10, 0) AS remaining_issues
FROM records
WHERE reject_reason IS NOT NULL
QUALIFY issue_no <= 10

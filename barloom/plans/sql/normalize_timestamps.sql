WITH parsed AS (
    SELECT file_id, line_no, timestamp_text, known.name AS zone,
        CASE WHEN regexp_full_match(timestamp_text, '[0-9]+') AND try_cast(timestamp_text AS BIGINT) <= 253402300799
             THEN try_cast(timestamp_text AS BIGINT) END AS seconds,
        regexp_replace(timestamp_text, '[\t-\r\x{85}\pZ]+', ' ') AS spaced,
        CASE WHEN regexp_full_match(spaced,
            '(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{8}) ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?')
              AND NOT regexp_matches(spaced, '^0000|/0000')
             THEN try_strptime(spaced, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M',
                                        '%Y%m%d %H:%M:%S', '%Y%m%d %H:%M']) END AS wall
    FROM {{raw_fields}}
    JOIN import_files USING (file_id)
    LEFT JOIN {{zone_names}} known ON known.name = coalesce(input_timezone, 'America/Chicago')
), placed AS (
    -- DuckDB takes the second of two equal clock readings, so earlier candidates are tried too.
    SELECT *,
        coalesce(seconds, list_min([
            candidate FOR candidate IN [epoch(timezone(zone, wall))::BIGINT - back FOR back IN [0, 1800, 3600, 7200]]
            IF timezone(zone, to_timestamp(candidate)) = wall])) AS instant
    FROM parsed
), local AS (
    SELECT *, timezone('America/Chicago', to_timestamp(instant)) AS chicago FROM placed
)
SELECT file_id, line_no,
    CASE WHEN timestamp_text IS NULL THEN 'missing' WHEN instant IS NOT NULL THEN 'ok' WHEN wall IS NULL
        THEN 'unrecognized'
         WHEN zone IS NULL THEN 'bad_zone' ELSE 'nonexistent' END AS status,
    instant AS ts_start_utc,
    strftime(chicago::DATE + (hour(chicago) >= 17)::INT, '%Y%m%d')::INT AS trading_date_ct_int,
    (hour(chicago) * 60 + minute(chicago))::INT AS ct_minute_of_day
FROM local

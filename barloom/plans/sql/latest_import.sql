WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY started_at_utc DESC, import_id DESC) AS age
        FROM imports
)
SELECT instrument_id, import_id, source_name, started_at_utc, finished_at_utc, status, error_summary,
    arg_min(import_id, age) FILTER (status = 'success') OVER runs AS last_success_import_id,
    coalesce(min(age) FILTER (status = 'success') OVER runs - 1, count(*) OVER runs) AS runs_since_success
FROM aged
WINDOW runs AS (PARTITION BY instrument_id)
QUALIFY age = 1

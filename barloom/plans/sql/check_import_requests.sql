SELECT file_id, input_timezone, merge_policy, error_code IS NOT NULL AS refused, error_code
FROM (
    SELECT *,
        CASE WHEN lower(file_name) NOT LIKE '_%.csv' THEN 'NOT_CSV'
             WHEN input_timezone NOT IN {{zone_names}} THEN 'BAD_ZONE'
             WHEN merge_policy NOT IN ('skip', 'overwrite') THEN 'BAD_POLICY' END AS error_code
    FROM (
        SELECT file_id, file_name,
            coalesce(input_timezone, 'America/Chicago') AS input_timezone,
            coalesce(merge_policy, 'skip') AS merge_policy
        FROM import_files
    )
)

WITH hashed AS (
    SELECT file_id, received_at_utc,
        sha256(coalesce(string_agg(line_text || chr(10), '' ORDER BY line_no), '')) AS source_hash
    FROM import_files LEFT JOIN import_lines USING (file_id)
    GROUP BY file_id, received_at_utc
), traced AS (
    SELECT file_id, source_hash,
        (SELECT min(import_id) FROM imports i WHERE status = 'success' AND i.source_hash = hashed.source_hash)
            AS prior_import_id,
        first_value(file_id) OVER (PARTITION BY source_hash ORDER BY received_at_utc, file_id) AS first_file_id
    FROM hashed
)
SELECT *, prior_import_id IS NOT NULL OR first_file_id != file_id AS is_repeat FROM traced

WITH named (table_name, column_name, id) AS (
    SELECT 'imports', 'instrument_id', instrument_id FROM imports
    UNION ALL SELECT 'bars_1m', 'instrument_id', instrument_id FROM bars_1m
    UNION ALL SELECT 'staged_bars', 'instrument_id', instrument_id FROM staged_bars
    UNION ALL SELECT 'bars_1m', 'source_import_id', source_import_id FROM bars_1m
    UNION ALL SELECT 'staged_bars', 'source_import_id', source_import_id FROM staged_bars
), judged AS (
    SELECT *, id IS NULL AS is_null,
        if(column_name = 'instrument_id', id NOT IN (SELECT instrument_id FROM instruments),
           id NOT IN (SELECT import_id FROM imports)) AS orphan
    FROM named
), checks (table_name, column_name) AS (
    VALUES ('imports', 'instrument_id'), ('bars_1m', 'instrument_id'), ('staged_bars', 'instrument_id'),
        ('bars_1m', 'source_import_id'), ('staged_bars', 'source_import_id')
)
SELECT table_name, column_name, count(*) FILTER (is_null) AS null_rows, count(id) AS rows_checked,
    count(id) FILTER (orphan) AS orphan_rows, count(DISTINCT id) FILTER (orphan) AS orphan_ids
FROM checks LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL

-- The cells of every non-empty line, unquoted and trimmed.
SELECT file_id, line_no,
    [regexp_replace(
        CASE WHEN cell LIKE '"%"%' THEN replace(regexp_replace(cell[2:], '"([^"]*)$', '\1'), '""', '"') ELSE cell END,
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
     FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)] AS cells
FROM import_lines
WHERE line_text != ''

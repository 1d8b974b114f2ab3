-- The seven fields of every data line, as text.
SELECT file_id, line_no,
    nullif(cells[timestamp_pos], '') AS timestamp_text, nullif(cells[open_pos], '') AS open_text,
    nullif(cells[high_pos], '') AS high_text, nullif(cells[low_pos], '') AS low_text,
    nullif(cells[close_pos], '') AS close_text, nullif(cells[volume_pos], '') AS volume_text,
    nullif(cells[trades_count_pos], '') AS trades_count_text
FROM {{line_cells}} JOIN {{vendor_column_mapping}} USING (file_id)
WHERE line_no > 1 AND missing_fields IS NULL

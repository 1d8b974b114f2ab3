WITH names AS (
    SELECT file_id, replace(lower(unnest(cells)), ' ', '_') AS name, generate_subscripts(cells, 1)::INT AS place
    FROM {{line_cells}}
    WHERE line_no = 1
), synonyms (field, names) AS (
    VALUES ('timestamp', ['datetime', 'date_time', 'timestamp', 'time', 'date']), ('open', ['open', 'o']),
        ('high', ['high', 'h']), ('low', ['low', 'l']), ('close', ['close', 'last', 'c']),
        ('volume', ['volume', 'vol', 'v']), ('trades_count', ['#_of_trades'])
), found AS (
    SELECT file_id, field, first(place ORDER BY list_position(s.names, name), place DESC) AS place
    FROM names JOIN synonyms s ON list_contains(s.names, name)
    GROUP BY ALL
), positions AS (
    SELECT file_id,
        max(place) FILTER (field = 'timestamp') AS timestamp_pos, max(place) FILTER (field = 'open') AS open_pos,
        max(place) FILTER (field = 'high') AS high_pos, max(place) FILTER (field = 'low') AS low_pos,
        max(place) FILTER (field = 'close') AS close_pos, max(place) FILTER (field = 'volume') AS volume_pos,
        max(place) FILTER (field = 'trades_count') AS trades_count_pos
    FROM import_files LEFT JOIN found USING (file_id)
    GROUP BY ALL
)
SELECT *,
    nullif(concat_ws(', ',
        if(timestamp_pos IS NULL, 'datetime/timestamp', NULL), if(open_pos IS NULL, 'open', NULL),
        if(high_pos IS NULL, 'high', NULL), if(low_pos IS NULL, 'low', NULL), if(close_pos IS NULL, 'close/last', NULL),
        if(volume_pos IS NULL, 'volume', NULL), if(trades_count_pos IS NULL, 'trades_count', NULL)), '')
            AS missing_fields
FROM positions

-- Of the batches that write a key, the last one decides its values.
WITH versions AS (
    SELECT s.* EXCLUDE (stage_id, staged_at_utc, sound, valid), merge_policy,
        dense_rank() OVER (PARTITION BY s.instrument_id, ts_start_utc ORDER BY started_at_utc, import_id) AS turn,
        EXISTS (FROM bars_1m b WHERE b.instrument_id = s.instrument_id AND b.ts_start_utc = s.ts_start_utc)
            AS was_stored
    FROM {{checked_staged_bars}} s JOIN imports ON source_import_id = import_id
    WHERE valid
    QUALIFY row_number() OVER (PARTITION BY import_id, s.instrument_id, ts_start_utc ORDER BY stage_id) = 1
), written AS (
    SELECT * EXCLUDE (merge_policy, turn, was_stored), if(was_stored, 'replaced', 'inserted') AS outcome
    FROM versions
    WHERE merge_policy = 'overwrite' OR (turn = 1 AND NOT was_stored)
    QUALIFY row_number() OVER (PARTITION BY instrument_id, ts_start_utc ORDER BY turn DESC) = 1
)
FROM written
UNION ALL BY NAME
SELECT *, 'kept' AS outcome
FROM bars_1m SEMI JOIN versions USING (instrument_id, ts_start_utc) ANTI JOIN written USING (instrument_id,
    ts_start_utc)

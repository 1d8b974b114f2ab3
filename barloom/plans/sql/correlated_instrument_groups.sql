WITH RECURSIVE moves AS MATERIALIZED (
    SELECT instrument_id, trading_date_ct_int, if(isfinite(x_close - x_open), x_close - x_open, NULL) AS move
    FROM {{session_extremes}}
    WHERE x_bars >= 405
), links AS MATERIALIZED (
    SELECT a.instrument_id, b.instrument_id AS other_id
    FROM moves a JOIN moves b ON a.trading_date_ct_int = b.trading_date_ct_int AND a.instrument_id != b.instrument_id
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(a.move + b.move) = count(*) AND corr(a.move, b.move) BETWEEN 0.8 AND 2
), reached AS (
    SELECT DISTINCT instrument_id, instrument_id AS origin FROM moves
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (instrument_id)
), members AS (
    SELECT instrument_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM links WHERE links.instrument_id = members.instrument_id) AS link_count FROM members

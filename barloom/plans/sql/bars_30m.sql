WITH bars AS (FROM bars_1m)
SELECT *, NULL::BIGINT AS derived_from_import_id FROM {{half_hours_of_bars}}

-- The bars of regular hours, with their half hour.
SELECT *, (ct_minute_of_day - 510) // 30 AS period FROM bars_1m WHERE ct_minute_of_day BETWEEN 510 AND 959

-- The names of the IANA time zone database. DuckDB also knows some legacy names that are not in it.
SELECT name
FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%'
  AND (length(name) != 3 OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC',
      'WET'))

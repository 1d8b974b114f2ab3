SELECT * EXCLUDE (reference_range) FROM {{traced_levels}} WHERE reference_range = 'ON' AND breach_ts_utc IS NOT NULL

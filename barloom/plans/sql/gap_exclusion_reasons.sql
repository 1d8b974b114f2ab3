SELECT instrument_id, exclusion_reason,
    count(*) AS excluded_pairs FROM {{gap_fill_daily}} WHERE NOT included GROUP BY ALL

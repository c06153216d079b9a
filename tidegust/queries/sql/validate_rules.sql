SELECT rule_id, status,
       if(status = 'ok', seconds[1], NULL) AS bin_seconds,
       if(status = 'ok', seconds[2], NULL) AS lookback_seconds,
       if(status = 'ok', level, NULL) AS threshold_value,
       make_timestamptz((SELECT as_of_us FROM clock) - lookback_seconds * 1000000) AS range_start
FROM checked_rules

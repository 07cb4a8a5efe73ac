SELECT * EXCLUDE (place, utc_time, date_key, flaw),
       CASE WHEN flaw = 'null_key' THEN flaw WHEN place > 1 THEN 'duplicate' ELSE flaw END AS reason
FROM {checked_lines}
WHERE place > 1 OR flaw IS NOT NULL

SELECT * EXCLUDE (place, utc_time, date_key, flaw) FROM {checked_lines} WHERE place = 1

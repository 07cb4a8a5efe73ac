SELECT * FROM {named_minute_totals}
QUALIFY window_end = max(window_end) OVER (PARTITION BY store_name)

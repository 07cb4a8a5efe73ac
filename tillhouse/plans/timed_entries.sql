-- The live table's entries with their time, where that is valid.
SELECT *, TRY_CAST(regexp_extract(last_updated, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
           AS updated_at
FROM live_metrics

SELECT
    bucket_name,
    event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY bucket_name ORDER BY event_time) AS silent_until,
    (epoch_us(silent_until) - epoch_us(event_time)) / 3600e6 AS silent_hours
FROM records
WHERE created
    AND bucket_name IS NOT NULL
    AND event_time IS NOT NULL
    AND object_key LIKE 'opt2/large/%.csv'
QUALIFY silent_hours > 14

WITH feeds AS (
    SELECT
        bucket_name,
        try_strptime(object_key[27:34], '%Y%m%d')::date AS feed_date,
        object_key[36] AS slot
    FROM feed_objects
    WHERE regexp_full_match(object_key, '(?s)opt2/large/investigations_\d{8}_[123].*\.csv')
        AND object_key[27:30] <> '0000'
),
owed AS (
    SELECT
        bucket_name,
        unnest((
            SELECT generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY) FROM feeds
        ))::date AS feed_date
    FROM (SELECT DISTINCT bucket_name FROM feed_objects)
)
SELECT
    bucket_name,
    feed_date,
    (3 - count(*))::int AS slots_found,
    string_agg(slot, ',' ORDER BY slot) AS missing_slots
FROM (SELECT *, unnest(['1', '2', '3']) AS slot FROM owed)
ANTI JOIN feeds USING (bucket_name, feed_date, slot)
GROUP BY ALL

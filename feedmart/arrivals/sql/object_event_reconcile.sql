WITH latest AS (
    SELECT *
    FROM records
    WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_key
        ORDER BY event_time DESC, message_id DESC, record_no DESC
    ) = 1
)
SELECT
    bucket_name,
    object_key,
    CASE
        WHEN o.etag IS NOT NULL AND created IS NOT TRUE THEN 'unannounced'
        WHEN created AND o.etag IS NULL THEN 'vanished'
        WHEN created AND l.etag IS DISTINCT FROM o.etag THEN 'other_version'
    END AS problem,
    event_time AS last_event_time,
    modified_at
FROM latest AS l FULL JOIN feed_objects AS o USING (bucket_name, object_key)
WHERE problem IS NOT NULL

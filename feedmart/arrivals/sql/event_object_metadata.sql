SELECT DISTINCT
    message_id, record_no, bucket_name, object_key, content_type, o.size_bytes, modified_at,
    CASE
        WHEN o.etag IS NULL THEN 'missing'
        WHEN o.etag = r.etag THEN 'current'
        ELSE 'replaced'
    END AS state
FROM records AS r LEFT JOIN feed_objects AS o USING (bucket_name, object_key)
WHERE created

SELECT DISTINCT bucket_name, object_key, event_time, event_name, size_bytes, etag
FROM records
WHERE COLUMNS(['bucket_name', 'object_key', 'event_time', 'event_name']) IS NOT NULL

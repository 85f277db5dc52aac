SELECT DISTINCT
    message_id,
    received_at,
    CASE
        WHEN coalesce(trim(body, ' '), '') = '' THEN 'empty'
        WHEN NOT json_valid(body) OR NOT regexp_matches(body, '^\s*\{') THEN 'bad_json'
        WHEN len(items) = 0 THEN 'no_records'
        WHEN list_bool_or(list_transform(items, lambda item:
            (item ->> '$.eventTime') IS NULL
            OR (item ->> '$.eventName') IS NULL
            OR (item ->> '$.s3.bucket.name') IS NULL
            OR (item ->> '$.s3.object.key') IS NULL
            OR starts_with(item ->> '$.eventName', 'ObjectCreated:')
                AND ((item ->> '$.s3.object.size') IS NULL OR (item ->> '$.s3.object.eTag') IS NULL)
        )) THEN 'missing_field'
    END AS reason,
    body
FROM record_lists
WHERE reason IS NOT NULL

SELECT DISTINCT
    message_id,
    record_no,
    bucket_name,
    object_key,
    object_key[6:10] AS feed_class,
    CASE
        WHEN object_key LIKE 'opt2/small/%' THEN 'lake_dimensions'
        WHEN object_key LIKE 'opt2/large/%' THEN 'lake_facts'
        WHEN object_key LIKE 'opt3/large/%' THEN 'stg_investigations'
        WHEN object_key = 'opt3/small/clients_top.csv' THEN 'dim_clients_top'
        ELSE 'dim_clients'
    END AS target,
    'Investigations | Feed Arrived [' || feed_class || '] | ' || object_key AS subject,
    '[File Size: ' || size_bytes || ']' AS notice
FROM records
WHERE created AND regexp_matches(object_key, '^opt[23]/(small|large)/')

WITH deliveries AS (
    SELECT feed_file, landed_at, count(*) AS line_count FROM investigations GROUP BY ALL
)
SELECT d.*, count(DISTINCT message_id) AS notices, min(received_at) AS first_notice_at
FROM deliveries AS d
LEFT JOIN records
    ON object_key = feed_file
    AND created
    AND bucket_name = 'example-landing-00000'
    AND received_at BETWEEN landed_at AND landed_at + INTERVAL 1 HOUR
GROUP BY ALL

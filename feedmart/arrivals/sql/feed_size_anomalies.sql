WITH compared AS (
    SELECT
        bucket_name,
        object_key,
        size_bytes,
        median(size_bytes::double) OVER (
            PARTITION BY bucket_name, object_key[1:4], isodow(make_timestamp(epoch_us(modified_at)))
        ) AS usual_size
    FROM feed_objects
    WHERE regexp_full_match(object_key, '(?s)opt[23]/large/.*\.csv')
)
SELECT
    *,
    CASE
        WHEN size_bytes = 0 THEN 'empty'
        WHEN size_bytes < usual_size / 10 THEN 'small'
        WHEN size_bytes > usual_size * 10 THEN 'large'
    END AS problem
FROM compared
WHERE problem IS NOT NULL

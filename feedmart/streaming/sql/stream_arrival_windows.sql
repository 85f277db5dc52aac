SELECT
    bucket_name,
    to_timestamp((floor(epoch(event_time) / (8 * 3600)) - back) * 8 * 3600) AS window_start,
    count(*) AS arrivals,
    coalesce(sum(size_bytes), 0)::bigint AS total_bytes,
    count(*) FILTER (received_at > event_time + INTERVAL 5 MINUTES) AS delayed
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM records)
WHERE created AND bucket_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL

WITH standing AS (
    SELECT
        *,
        (SELECT max(t.landed_at) FROM top_lists AS t WHERE t.landed_at <= d.landed_at) AS list
    FROM detail AS d
    QUALIFY landed_at = max(landed_at) OVER (PARTITION BY feed_file)
)
SELECT
    bus_dt,
    s.client_id,
    sum(turnaround)::bigint AS total_tat,
    avg(turnaround) AS avg_tat,
    sum(inqr_amt)::bigint AS total_value,
    count(inqr_id) AS rslv_cnt
FROM standing AS s
LEFT JOIN top_lists AS t ON s.client_id = t.client_id AND list IS NOT DISTINCT FROM t.landed_at
GROUP BY ALL

WITH newest AS (
    SELECT client_id, max(top_client_ind) AS top_client_ind
    FROM top_lists
    WHERE landed_at IS NOT DISTINCT FROM (SELECT max(landed_at) FROM top_lists)
    GROUP BY client_id
),
standing AS (FROM detail QUALIFY landed_at = max(landed_at) OVER (PARTITION BY feed_file))
SELECT
    bus_dt,
    client_id,
    top_client_ind,
    sum(turnaround)::bigint AS total_tat,
    avg(turnaround) AS avg_tat,
    sum(inqr_amt)::bigint AS total_value,
    count(inqr_id) AS rslv_cnt
FROM standing LEFT JOIN newest USING (client_id)
GROUP BY ALL

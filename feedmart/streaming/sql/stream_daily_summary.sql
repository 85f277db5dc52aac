SELECT
    bus_dt,
    listed IS NOT NULL AS is_top,
    sum(turnaround)::bigint AS total_tat,
    avg(turnaround) AS avg_tat,
    sum(inqr_amt)::bigint AS total_value,
    count(inqr_id) AS rslv_cnt
FROM detail LEFT JOIN top_ids USING (client_id)
GROUP BY ALL

SELECT
    bus_dt,
    client_id,
    sum(turnaround)::bigint AS total_tat,
    avg(turnaround) AS avg_tat,
    sum(inqr_amt)::bigint AS total_value,
    count(inqr_id) AS rslv_cnt,
    year, month, day
FROM detail LEFT JOIN clients_top USING (client_id)
GROUP BY ALL

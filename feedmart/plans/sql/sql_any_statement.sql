SELECT
    bus_month,
    CASE
        WHEN client_id IN (SELECT client_id FROM top_ids) THEN 'top'
        WHEN client_id IN (SELECT client_id FROM clients_all) THEN 'known'
        ELSE 'unknown'
    END AS standing,
    count(inqr_id) AS rslv_cnt,
    sum(inqr_amt)::bigint AS total_value,
    sum(turnaround)::bigint AS total_tat,
    (max(bus_dt) - min(bus_dt))::int AS days_spanned
FROM detail LEFT JOIN clients_top USING (client_id)
GROUP BY 1, 2

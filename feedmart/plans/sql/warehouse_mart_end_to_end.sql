SELECT
    bus_dt,
    client_id,
    sum(first_tat + last_tat)::bigint AS total_tat,
    trunc(avg(first_tat + last_tat))::int AS avg_tat,
    sum(inqr_amt)::bigint AS total_value,
    count(inqr_id) AS rslv_cnt
FROM warehouse_detail
GROUP BY ALL

-- Volume, value and turnaround per month, for top, other known and unknown clients.
WITH standings AS (
    -- A client in both dimensions is a top client, since 'top' sorts after 'known'.
    SELECT client_id, max(standing) AS standing
    FROM (
        SELECT client_id, 'known' AS standing FROM public.dim_clients
        UNION ALL
        SELECT client_id, 'top' FROM public.dim_clients_top WHERE top_client_ind = 'Y'
    )
    GROUP BY client_id
)
SELECT
    trunc(bus_dt, 'month') AS bus_month,
    coalesce(standing, 'unknown') AS standing,
    sum(rslv_cnt) AS rslv_cnt,
    sum(total_value) AS total_value,
    sum(total_tat) AS total_tat,
    max(bus_dt) - min(bus_dt) AS days_spanned
FROM public.fact_summ
LEFT JOIN standings USING (client_id)
GROUP BY ALL

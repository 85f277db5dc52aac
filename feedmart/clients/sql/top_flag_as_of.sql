WITH dated AS (
    SELECT
        line_id,
        bus_dt,
        client_id,
        (
            SELECT max(t.landed_at)
            FROM clients_top_deliveries AS t
            WHERE make_timestamp(epoch_us(t.landed_at))::date <= bus_dt
        ) AS list_landed_at
    FROM detail
)
SELECT d.*, max(top_client_ind) AS top_client_ind
FROM dated AS d
LEFT JOIN top_lists AS t
    ON d.client_id = t.client_id AND list_landed_at IS NOT DISTINCT FROM t.landed_at
GROUP BY ALL

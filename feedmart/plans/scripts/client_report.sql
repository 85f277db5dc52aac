-- Clients with at least :min_count inquiries: their name, standing, volume and value.
WITH activity AS (
    SELECT
        client_id,
        sum(rslv_cnt) AS rslv_cnt,
        sum(total_value) AS total_value,
        count(bus_dt) AS active_days
    FROM fact_summ
    WHERE client_id IS NOT NULL
    GROUP BY client_id
    HAVING sum(rslv_cnt) >= :min_count
),
names AS (
    SELECT client_id, max(client_name) AS client_name FROM dim_clients GROUP BY client_id
),
standing AS (
    SELECT DISTINCT client_id, true AS is_top FROM dim_clients_top WHERE top_client_ind = 'Y'
)
SELECT client_id, client_name, is_top IS NOT NULL AS is_top, rslv_cnt, total_value, active_days
FROM activity
LEFT JOIN names USING (client_id)
LEFT JOIN standing USING (client_id)

SELECT
    client_id,
    client_name,
    listed IS NOT NULL AS is_top,
    count(inqr_id) AS rslv_cnt,
    sum(inqr_amt)::bigint AS total_value,
    count(DISTINCT bus_dt) AS active_days
FROM detail LEFT JOIN client_names USING (client_id) LEFT JOIN top_ids USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY ALL
HAVING count(inqr_id) >= 5

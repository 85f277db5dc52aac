WITH flagged AS (SELECT * FROM detail LEFT JOIN clients_top USING (client_id)),
stored AS (
    SELECT 'feed' AS table_name, client_id, (inqr_id IS NOT NULL)::int AS counted, inqr_amt
    FROM detail
    UNION ALL
    SELECT 'dim_clients', client_id, NULL, NULL FROM clients_all
    UNION ALL
    SELECT 'dim_clients_top', client_id, NULL, NULL FROM clients_top
    UNION ALL
    SELECT 'fact_detail', client_id, (inqr_id IS NOT NULL)::int, inqr_amt FROM flagged
    UNION ALL
    SELECT 'fact_summ', client_id, count(inqr_id), sum(inqr_amt)
    FROM flagged
    GROUP BY bus_dt, client_id
)
SELECT
    name AS table_name,
    count(stored.table_name) AS row_count,
    count(stored.table_name) - count(client_id) AS null_client_rows,
    CASE WHEN name NOT LIKE 'dim%' THEN coalesce(sum(counted), 0)::bigint END AS inquiry_count,
    sum(inqr_amt)::bigint AS total_value
FROM unnest(['feed', 'dim_clients', 'dim_clients_top', 'fact_detail', 'fact_summ']) AS named(name)
LEFT JOIN stored ON stored.table_name = name
GROUP BY name

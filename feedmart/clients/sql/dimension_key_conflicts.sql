WITH listed AS (
    SELECT 'dim_clients' AS dim_table, client_id, [client_name] AS value FROM clients_all
    UNION ALL
    SELECT 'dim_clients_top', client_id, [top_client_ind] FROM clients_top
)
SELECT
    dim_table,
    client_id,
    count(*) AS row_count,
    count(DISTINCT value) AS value_count,
    CASE
        WHEN client_id IS NULL THEN 'null_key'
        WHEN value_count > 1 THEN 'conflict'
        ELSE 'repeat'
    END AS problem
FROM listed
GROUP BY dim_table, client_id
HAVING client_id IS NULL OR row_count > 1

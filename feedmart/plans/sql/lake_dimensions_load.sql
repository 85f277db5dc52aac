SELECT 'dim_clients' AS dim_table, client_id, client_name, NULL::varchar AS top_client_ind
FROM clients_all
UNION ALL
SELECT 'dim_clients_top', client_id, NULL, top_client_ind
FROM clients_top

SELECT 'dim_clients' AS dim_table, client_id, client_name, NULL::varchar AS top_client_ind
FROM client_lists
WHERE landed_at IS NOT DISTINCT FROM (SELECT max(landed_at) FROM client_lists)
    AND length(client_id) <= 50
    AND coalesce(length(client_name), 0) <= 100
UNION ALL
SELECT 'dim_clients_top', client_id, NULL, top_client_ind
FROM top_lists
WHERE landed_at IS NOT DISTINCT FROM (SELECT max(landed_at) FROM top_lists)
    AND length(client_id) <= 50
    AND coalesce(length(top_client_ind), 0) <= 1

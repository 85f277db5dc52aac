SELECT
    client_id,
    client_name,
    landed_at IS NOT DISTINCT FROM (SELECT max(landed_at) FROM client_lists) AS is_active,
    landed_at AS last_seen_at
FROM client_lists
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY landed_at DESC NULLS LAST, client_name DESC NULLS LAST
) = 1

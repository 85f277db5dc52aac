WITH active AS (
    SELECT client_id, count(*) AS line_count, min(landed_at) AS first_landed_at
    FROM investigations
    WHERE client_id IS NOT NULL
    GROUP BY client_id
),
delivered AS (
    SELECT client_id, min(landed_at) AS known_from FROM clients_all_deliveries GROUP BY client_id
)
SELECT
    client_id,
    CASE WHEN known_from IS NULL THEN 'unknown' ELSE 'late' END AS status,
    line_count,
    first_landed_at,
    known_from
FROM active ANTI JOIN client_names USING (client_id) LEFT JOIN delivered USING (client_id)
UNION ALL
SELECT client_id, 'idle', 0, NULL, NULL
FROM client_names ANTI JOIN active USING (client_id)
WHERE client_id IS NOT NULL

WITH steps AS (
    SELECT landed_at, lag(landed_at) OVER (ORDER BY landed_at) AS before
    FROM (SELECT DISTINCT landed_at FROM clients_all_deliveries)
),
listed AS (
    SELECT landed_at AS list, client_id, max(client_name) AS name
    FROM client_lists
    WHERE client_id IS NOT NULL
    GROUP BY ALL
),
older AS (SELECT * FROM steps JOIN listed ON list IS NOT DISTINCT FROM before),
newer AS (SELECT * FROM steps JOIN listed ON list = landed_at)
SELECT
    landed_at,
    client_id,
    CASE
        WHEN older.client_id IS NULL THEN 'added'
        WHEN newer.client_id IS NULL THEN 'removed'
        WHEN older.name IS DISTINCT FROM newer.name THEN 'renamed'
    END AS change_type,
    older.name AS old_name,
    newer.name AS new_name
FROM older FULL JOIN newer USING (landed_at, client_id)
WHERE change_type IS NOT NULL

WITH steps AS (
    SELECT landed_at, row_number() OVER by_time AS step, lead(landed_at) OVER by_time AS after
    FROM (SELECT DISTINCT landed_at FROM clients_all_deliveries)
    WINDOW by_time AS (ORDER BY landed_at)
),
listed AS (
    SELECT landed_at, client_id, max(client_name) AS client_name
    FROM clients_all_deliveries
    WHERE client_id IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY client_id, client_name ORDER BY step) AS run
    FROM listed JOIN steps USING (landed_at)
)
SELECT
    client_id,
    min(landed_at) AS valid_from,
    last(after ORDER BY step) AS valid_to,
    client_name,
    row_number() OVER (PARTITION BY client_id ORDER BY min(landed_at))::int AS version_no,
    valid_to IS NULL AS is_current
FROM runs
GROUP BY client_id, client_name, run

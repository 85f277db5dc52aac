WITH
listed AS (
    SELECT DISTINCT client_id AS listed_id FROM clients_all WHERE trim(client_id, ' ') <> ''
),
unlisted AS (
    SELECT client_id, count(*) AS line_count
    FROM investigations
    WHERE trim(client_id, ' ') <> '' AND client_id NOT IN (FROM listed)
    GROUP BY ALL
)
SELECT
    client_id,
    line_count,
    count(*) AS listed_ids,
    CASE WHEN count(*) = 1 THEN min(listed_id) END AS repaired_id
FROM unlisted JOIN listed ON ltrim(trim(client_id, ' '), '0') = ltrim(trim(listed_id, ' '), '0')
GROUP BY client_id, line_count

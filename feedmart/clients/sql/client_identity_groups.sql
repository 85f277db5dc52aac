WITH RECURSIVE borne AS (
    SELECT DISTINCT
        client_id, nullif(lower(regexp_replace(trim(client_name, ' '), ' +', ' ', 'g')), '') AS name
    FROM client_lists
    WHERE client_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.client_id AS one, b.client_id AS other
    FROM borne AS a JOIN borne AS b ON a.name = b.name AND a.client_id <> b.client_id
),
reached(origin, client_id) AS (
    SELECT client_id, client_id FROM borne
    UNION
    SELECT origin, other FROM reached JOIN links ON client_id = one WHERE origin < other
)
SELECT
    client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY client_id

WITH asked AS (
    SELECT DISTINCT
        object_key,
        event_time,
        CASE
            WHEN object_key LIKE 'opt2/large/%' THEN 'lake_facts'
            WHEN object_key LIKE 'opt2/small/%' THEN 'lake_dimensions'
            WHEN object_key LIKE 'opt3/large/%' THEN 'stg_investigations'
            WHEN object_key = 'opt3/small/clients_top.csv' THEN 'dim_clients_top'
            WHEN object_key LIKE 'opt3/small/%' THEN 'dim_clients'
        END AS target
    FROM records
    WHERE bucket_name = 'example-landing-00000' AND created AND event_time IS NOT NULL
),
listings AS (
    SELECT 'clients_all.csv' AS name, landed_at, client_id, length(client_name) > 100 AS too_long
    FROM clients_all_deliveries
    UNION ALL
    SELECT 'clients_top.csv', landed_at, client_id, length(top_client_ind) > 1
    FROM clients_top_deliveries
),
file_lines AS (
    SELECT feed_file, landed_at, true AS accepted FROM investigations
    UNION ALL
    SELECT feed_file, landed_at, if(line_no = 1, NULL, line_id IN (SELECT line_id FROM good_lines))
    FROM investigation_lines
    UNION ALL
    SELECT 'opt2/small/' || name, landed_at, true FROM listings
    UNION ALL
    SELECT
        'opt3/small/' || name, landed_at, (length(client_id) <= 50) IS TRUE AND too_long IS NOT TRUE
    FROM listings
),
found AS (
    SELECT
        asked.*,
        count(feed_file) > 0 AS has_file,
        count(*) FILTER (accepted) AS good,
        count(*) FILTER (NOT accepted) AS bad
    FROM asked
    LEFT JOIN file_lines ON feed_file = object_key AND epoch_us(landed_at) = epoch_us(event_time)
    GROUP BY ALL
)
SELECT
    object_key,
    event_time,
    target,
    CASE
        WHEN NOT has_file THEN 'missing'
        WHEN event_time = max(event_time) OVER (PARTITION BY object_key, has_file) THEN 'loaded'
        ELSE 'superseded'
    END AS status,
    if(status = 'loaded', good, 0) AS accepted_lines,
    if(status = 'loaded', bad, 0) AS rejected_lines
FROM found
WHERE target IS NOT NULL

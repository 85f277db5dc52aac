WITH placed AS (
    SELECT
        date_trunc('week', bus_dt)::date AS week_start,
        listed IS NOT NULL AS is_top,
        first_tat,
        100 * count(*) OVER (PARTITION BY week_start, is_top ORDER BY first_tat)
            // count(*) OVER (PARTITION BY week_start, is_top) AS reached
    FROM inquiries LEFT JOIN top_ids USING (client_id)
    WHERE bus_dt IS NOT NULL AND first_tat >= 0
)
SELECT
    week_start,
    is_top,
    count(*) AS inquiries,
    avg(first_tat) AS avg_first_tat,
    min(first_tat) FILTER (reached >= 50) AS p50,
    min(first_tat) FILTER (reached >= 90) AS p90,
    min(first_tat) FILTER (reached >= 99) AS p99
FROM placed
GROUP BY ALL

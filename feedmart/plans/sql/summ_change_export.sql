WITH exports AS (
    SELECT landed_on AS export_date, row_number() OVER (ORDER BY landed_on) AS turn
    FROM (SELECT DISTINCT landed_on FROM detail)
),
standing AS (
    SELECT turn, feed_file, max(landed_at) AS landed_at
    FROM exports
    JOIN (SELECT DISTINCT feed_file, landed_at, landed_on FROM detail) ON landed_on <= export_date
    GROUP BY ALL
),
states AS (
    SELECT
        turn,
        {bus_dt: bus_dt, client_id: client_id} AS grain,
        {
            total_tat: sum(turnaround)::bigint,
            avg_tat: avg(turnaround),
            total_value: sum(inqr_amt)::bigint,
            rslv_cnt: count(inqr_id)
        } AS measures
    FROM standing JOIN detail USING (feed_file, landed_at)
    GROUP BY turn, bus_dt, client_id
),
compared AS (
    SELECT turn, grain, any_value(measures) AS newer, any_value(earlier) AS older
    FROM (
        FROM states
        UNION ALL BY NAME
        SELECT turn + 1 AS turn, grain, measures AS earlier FROM states
    )
    GROUP BY turn, grain
)
SELECT
    export_date,
    grain.*,
    CASE WHEN older IS NULL THEN 'insert' WHEN newer IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    newer.*
FROM compared JOIN exports USING (turn)
WHERE newer IS DISTINCT FROM older

WITH restated AS (
    SELECT feed_file, landed_at, bus_dt
    FROM detail
    WHERE bus_dt IS NOT NULL
    GROUP BY feed_file, landed_at, bus_dt
    QUALIFY row_number() OVER (
        PARTITION BY feed_file, landed_at ORDER BY count(*) DESC, bus_dt DESC
    ) = 1
),
standing AS (
    SELECT *
    FROM restated
    QUALIFY row_number() OVER (PARTITION BY bus_dt ORDER BY landed_at DESC, feed_file DESC) = 1
)
SELECT line_id, feed_file, landed_at, bus_dt, inqr_id, client_id, inqr_amt, year, month, day
FROM detail JOIN standing USING (feed_file, landed_at, bus_dt)

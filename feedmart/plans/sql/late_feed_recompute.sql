WITH touched AS (
    SELECT DISTINCT bus_dt FROM detail WHERE landed_on = (SELECT max(landed_on) FROM detail)
)
SELECT
    *,
    EXISTS (FROM touched AS t WHERE t.bus_dt IS NOT DISTINCT FROM s.bus_dt) AS recomputed
FROM summary AS s

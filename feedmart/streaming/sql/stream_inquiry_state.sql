WITH compared AS (
    SELECT
        line_id,
        inqr_id,
        landed_at,
        row_number() OVER reports = 1 AS "new",
        calc_rslv_dt > coalesce(lag(calc_rslv_dt) OVER reports, DATE '-infinity') AS resolved,
        ropn_cn > lag(ropn_cn) OVER reports AS reopened,
        owner <> lag(owner) OVER reports AS handed_over
    FROM detail
    WHERE inqr_id IS NOT NULL
    WINDOW reports AS (PARTITION BY inqr_id ORDER BY landed_at, line_id)
)
SELECT line_id, change_type, inqr_id, landed_at
FROM compared UNPIVOT (happened FOR change_type IN ("new", resolved, reopened, handed_over))
WHERE happened

WITH judged AS (
    SELECT
        feed_file,
        landed_at,
        bus_dt IS NULL OR inqr_id IS NULL OR client_id IS NULL AS keyless,
        first_tat < 0 AS before_entry,
        last_tat < 0 AS before_reopen,
        (ropn_cn > 0 AND last_ropned_dt IS NULL)
            OR (ropn_cn = 0 AND last_ropned_dt IS NOT NULL) AS mismatched,
        greatest(bus_dt, calc_rslv_dt, case_entr_dt, frst_rslv_dt, last_ropned_dt) > landed_on
            AS ahead
    FROM detail
)
SELECT
    feed_file,
    landed_at,
    count(*) AS line_count,
    count(*) FILTER (keyless) AS missing_key,
    count(*) FILTER (before_entry) AS resolved_before_entry,
    count(*) FILTER (before_reopen) AS resolved_before_reopen,
    count(*) FILTER (mismatched) AS reopen_mismatch,
    count(*) FILTER (ahead) AS future_date,
    count(*) FILTER ((keyless OR before_entry OR before_reopen OR mismatched OR ahead) IS NOT TRUE)
        AS clean_lines
FROM judged
GROUP BY feed_file, landed_at

WITH arrivals AS (
    SELECT
        detail.bus_dt,
        detail.landed_on,
        row_number() OVER (
            PARTITION BY
                raw.bus_dt, raw.prpc_lob_seq_id, raw.inqr_id, raw.client_id, raw.calc_rslv_dt,
                raw.case_entr_dt, raw.frst_rslv_dt, raw.last_ropned_dt, raw.ropn_cn, raw.inqr_amt,
                raw.inqr_amt_ccy, raw.case_own_nm
            ORDER BY raw.landed_at
        ) = 1 AS is_first
    FROM detail JOIN investigations AS raw USING (line_id)
    WHERE detail.bus_dt IS NOT NULL
    UNION ALL
    SELECT day, NULL, NULL FROM feed_days
)
SELECT
    bus_dt,
    count(*) FILTER (is_first) AS line_count,
    count(*) FILTER (NOT is_first) AS copies,
    count(*) FILTER (is_first AND landed_on > bus_dt) AS late_lines,
    (max(landed_on - bus_dt) FILTER (is_first))::int AS days_to_complete,
    late_lines / nullif(line_count, 0) AS late_share
FROM arrivals
GROUP BY bus_dt

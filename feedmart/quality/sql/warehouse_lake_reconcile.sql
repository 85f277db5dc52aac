WITH judged AS (
    SELECT
        t.bus_dt,
        t.client_id,
        t.inqr_amt,
        (t.bus_dt IS NULL) = (r.bus_dt IS NULL)
            AND (t.calc_rslv_dt IS NULL) = (r.calc_rslv_dt IS NULL)
            AND (t.case_entr_dt IS NULL) = (r.case_entr_dt IS NULL)
            AND (t.frst_rslv_dt IS NULL) = (r.frst_rslv_dt IS NULL)
            AND (t.last_ropned_dt IS NULL) = (r.last_ropned_dt IS NULL)
            AND (t.prpc_lob_seq_id IS NULL) = (r.prpc_lob_seq_id IS NULL)
            AND (t.ropn_cn IS NULL) = (r.ropn_cn IS NULL)
            AND (t.inqr_amt IS NULL) = (r.inqr_amt IS NULL)
            AND greatest(length(r.prpc_lob_seq_id), length(r.ropn_cn), 0) <= 10
            AND greatest(length(r.inqr_amt_ccy), 0) <= 20
            AND greatest(length(r.client_id), 0) <= 50
            AND greatest(length(r.inqr_id), length(r.inqr_amt), length(r.case_own_nm), 0) <= 100
            AS kept
    FROM typed AS t JOIN investigations AS r USING (line_id)
)
SELECT
    bus_dt,
    client_id,
    count(*) AS lake_lines,
    count(*) FILTER (kept) AS warehouse_lines,
    coalesce(sum(inqr_amt), 0)::bigint AS lake_value,
    coalesce(sum(inqr_amt) FILTER (kept), 0)::bigint AS warehouse_value,
    lake_value - warehouse_value AS value_gap
FROM judged
GROUP BY bus_dt, client_id
HAVING lake_lines <> warehouse_lines

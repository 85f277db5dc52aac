SELECT
    line_id,
    feed_file,
    first_value(line_id) OVER copies AS original_line_id,
    CASE
        WHEN feed_file <> first_value(feed_file) OVER copies THEN 'other_file'
        WHEN landed_at <> first_value(landed_at) OVER copies THEN 'resent_file'
        ELSE 'same_delivery'
    END AS kind
FROM investigations
WINDOW copies AS (
    PARTITION BY
        bus_dt, prpc_lob_seq_id, inqr_id, client_id, calc_rslv_dt, case_entr_dt,
        frst_rslv_dt, last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm
    ORDER BY landed_at, line_id
)
QUALIFY line_id <> original_line_id

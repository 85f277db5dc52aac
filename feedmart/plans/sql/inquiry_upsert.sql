SELECT
    bus_dt, prpc_lob_seq_id, inqr_id, client_id, calc_rslv_dt, case_entr_dt,
    frst_rslv_dt, last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm,
    first_tat, last_tat, line_id
FROM detail
WHERE inqr_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY inqr_id ORDER BY bus_dt DESC NULLS LAST, landed_at DESC, line_id DESC
) = 1

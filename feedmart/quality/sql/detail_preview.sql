SELECT
    row_number() OVER (ORDER BY bus_dt NULLS LAST, inqr_id NULLS LAST, line_id)::int AS row_no,
    line_id,
    bus_dt, prpc_lob_seq_id, inqr_id, client_id, calc_rslv_dt, case_entr_dt,
    frst_rslv_dt, last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm,
    first_tat, last_tat
FROM detail
QUALIFY row_no <= 10

SELECT
    bus_dt, prpc_lob_seq_id, inqr_id, client_id, calc_rslv_dt, case_entr_dt,
    frst_rslv_dt, last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm,
    first_tat, last_tat, top_client_ind, year, month, day
FROM detail LEFT JOIN clients_top USING (client_id)

SELECT
    grouping(bus_month, prpc_lob_seq_id, inqr_amt_ccy)::int AS rollup_level,
    bus_month, prpc_lob_seq_id, inqr_amt_ccy,
    sum(turnaround)::bigint AS total_tat,
    avg(turnaround) AS avg_tat,
    sum(inqr_amt)::bigint AS total_value,
    count(inqr_id) AS rslv_cnt
FROM detail
GROUP BY CUBE (bus_month, prpc_lob_seq_id, inqr_amt_ccy)
HAVING count(*) > 0

SELECT
    bus_month,
    prpc_lob_seq_id,
    count(*) AS inquiries,
    count(*) FILTER (first_tat >= 0) AS measured,
    count(*) FILTER (first_tat BETWEEN 0 AND 5) AS within_limit,
    within_limit / nullif(measured, 0) AS share
FROM inquiries
GROUP BY bus_month, prpc_lob_seq_id

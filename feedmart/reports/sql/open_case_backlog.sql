SELECT
    d.day AS as_of,
    prpc_lob_seq_id,
    count(*) AS open_inquiries,
    avg(d.day - case_entr_dt) AS avg_age,
    count(*) FILTER (d.day - case_entr_dt > 30) AS over_30_days
FROM feed_days AS d
JOIN inquiries ON case_entr_dt <= d.day AND d.day < coalesce(frst_rslv_dt, DATE 'infinity')
GROUP BY ALL

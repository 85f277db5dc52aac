SELECT
    owner,
    count(*) AS inquiries,
    count(DISTINCT i.client_id) AS client_count,
    count(*) FILTER (raw.calc_rslv_dt IS NULL) AS open_inquiries,
    median(first_tat::double) FILTER (first_tat >= 0) AS median_first_tat,
    avg((i.ropn_cn > 0)::int) AS reopen_rate
FROM inquiries AS i JOIN investigations AS raw USING (line_id)
GROUP BY owner

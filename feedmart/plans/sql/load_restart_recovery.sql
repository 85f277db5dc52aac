SELECT
    date_trunc('month', landed_on)::date AS load_month,
    'processed' AS status,
    CASE WHEN max(landed_on) = (SELECT max(landed_on) FROM detail) THEN 2 ELSE 1 END AS attempts,
    count(*) AS detail_rows,
    count(inqr_id) AS rslv_cnt,
    sum(inqr_amt)::bigint AS total_value
FROM detail
GROUP BY 1

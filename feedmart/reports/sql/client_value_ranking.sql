SELECT
    bus_month,
    currency,
    row_number() OVER (
        PARTITION BY bus_month, currency ORDER BY sum(inqr_amt) DESC, client_id
    )::int AS rank_no,
    client_id,
    client_name,
    sum(inqr_amt)::bigint AS total_value,
    count(*) AS inquiries
FROM inquiries LEFT JOIN client_names USING (client_id)
WHERE COLUMNS(['bus_dt', 'client_id', 'currency', 'inqr_amt']) IS NOT NULL
GROUP BY bus_month, currency, client_id, client_name
QUALIFY rank_no <= 10

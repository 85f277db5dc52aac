SELECT
    inqr_id,
    lag(inqr_id) OVER same_matter AS earlier_inqr_id,
    client_id,
    inqr_amt,
    (case_entr_dt - lag(case_entr_dt) OVER same_matter)::int AS days_apart
FROM inquiries
WHERE COLUMNS(['client_id', 'inqr_amt', 'inqr_amt_ccy', 'case_entr_dt']) IS NOT NULL
WINDOW same_matter AS (
    PARTITION BY client_id, inqr_amt, inqr_amt_ccy ORDER BY case_entr_dt, inqr_id
)
QUALIFY days_apart <= 7

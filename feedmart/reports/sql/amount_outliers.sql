WITH placed AS (
    SELECT
        *,
        100 * count(*) OVER (PARTITION BY currency ORDER BY inqr_amt)
            >= 99 * count(*) OVER (PARTITION BY currency) AS in_tail
    FROM inquiries
    WHERE currency IS NOT NULL AND inqr_amt > 0
)
SELECT
    inqr_id, client_id, currency, inqr_amt,
    min(inqr_amt) FILTER (in_tail) OVER (PARTITION BY currency) AS p99
FROM placed
QUALIFY inqr_amt > 10 * p99::hugeint

WITH months AS (
    SELECT client_id, date_trunc('month', case_entr_dt)::date AS entry_month, count(*) AS entered
    FROM inquiries
    WHERE client_id IS NOT NULL AND case_entr_dt IS NOT NULL
    GROUP BY ALL
),
before AS (SELECT * REPLACE ((entry_month + INTERVAL 1 MONTH)::date AS entry_month) FROM months)
SELECT
    client_id,
    entry_month,
    coalesce(months.entered, 0) AS inquiries,
    coalesce(before.entered, 0) AS previous_inquiries,
    (coalesce(months.entered, 0) - before.entered) / before.entered AS growth
FROM months FULL JOIN before USING (client_id, entry_month)

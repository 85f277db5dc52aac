WITH weeks AS (
    SELECT
        date_trunc('week', case_entr_dt)::date AS entry_week,
        first_tat // 7 AS weeks_taken,
        count(*) AS resolved
    FROM inquiries
    WHERE case_entr_dt IS NOT NULL AND coalesce(first_tat, 0) >= 0
    GROUP BY ALL
)
SELECT
    entry_week,
    weeks_taken,
    sum(resolved) OVER (PARTITION BY entry_week)::bigint AS cohort_size,
    resolved,
    sum(resolved) OVER (PARTITION BY entry_week ORDER BY weeks_taken NULLS LAST) / cohort_size
        AS cumulative_share
FROM weeks
QUALIFY weeks_taken IS NOT NULL

-- Per business day, the staged lines whose first resolution took more than :limit days.
DROP TABLE IF EXISTS public.slow_cases;

CREATE TABLE public.slow_cases AS
SELECT
    TO_DATE(bus_dt, 'DD/MM/YYYY') AS bus_dt,
    TO_DATE(frst_rslv_dt, 'DD/MM/YYYY') - TO_DATE(case_entr_dt, 'DD/MM/YYYY') AS first_tat,
    to_date(calc_rslv_dt, 'dd/mm/yyyy') - to_date(last_ropned_dt, 'dd/mm/yyyy') AS last_tat
FROM public.stg_investigations
WHERE to_date(frst_rslv_dt, 'dd/mm/yyyy') - to_date(case_entr_dt, 'dd/mm/yyyy') > :limit;

SELECT
    bus_dt,
    count(*) AS slow_lines,
    sum(first_tat - :limit) AS days_over,
    avg(first_tat) AS avg_first_tat,
    sum(first_tat + last_tat) AS total_tat
FROM public.slow_cases
GROUP BY bus_dt

SELECT
    bus_dt,
    count(*) AS slow_lines,
    sum(first_tat - 5)::bigint AS days_over,
    avg(first_tat) AS avg_first_tat,
    sum(first_tat + (calc_rslv_dt - last_ropned_dt))::bigint AS total_tat
FROM (SELECT *, frst_rslv_dt - case_entr_dt AS first_tat FROM good_lines)
WHERE first_tat > 5
GROUP BY bus_dt

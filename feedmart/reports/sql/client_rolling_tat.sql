SELECT DISTINCT
    client_id,
    bus_dt,
    count(inqr_id) OVER week AS rslv_cnt_7d,
    avg(turnaround) OVER week AS avg_tat_7d,
    count(inqr_id) OVER four_weeks AS rslv_cnt_28d,
    avg(turnaround) OVER four_weeks AS avg_tat_28d
FROM detail
WHERE client_id IS NOT NULL AND bus_dt IS NOT NULL
WINDOW
    week AS (PARTITION BY client_id ORDER BY bus_dt RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY client_id ORDER BY bus_dt RANGE INTERVAL 27 DAYS PRECEDING)

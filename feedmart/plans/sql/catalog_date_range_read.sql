SELECT line_id, bus_dt, inqr_id, client_id, inqr_amt, first_tat, year, month, day
FROM detail
WHERE bus_dt BETWEEN DATE '2023-12-28' AND DATE '2024-01-03'

SELECT line_id, feed_file, landed_at, bus_dt, inqr_id, client_id, inqr_amt
FROM detail
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY feed_file)

SELECT
    bus_dt,
    client_id,
    try_cast(s.total_tat AS smallint) AS total_tat,
    try_cast(trunc(s.avg_tat) AS smallint) AS avg_tat,
    total_value,
    try_cast(s.rslv_cnt AS smallint) AS rslv_cnt,
    least(s.total_tat, trunc(s.avg_tat), 0) < -32768
        OR greatest(s.total_tat, trunc(s.avg_tat), s.rslv_cnt) > 32767 AS overflowed
FROM summary AS s

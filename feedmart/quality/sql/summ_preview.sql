SELECT row_number() OVER (ORDER BY bus_dt NULLS LAST, client_id NULLS LAST)::int AS row_no, *
FROM summary
QUALIFY row_no <= 10

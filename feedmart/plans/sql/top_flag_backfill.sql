WITH newest AS (
    SELECT client_id, max(top_client_ind) AS new_ind
    FROM top_lists
    WHERE landed_at IS NOT DISTINCT FROM (SELECT max(landed_at) FROM top_lists)
    GROUP BY client_id
)
SELECT line_id, bus_dt, client_id, top_client_ind AS old_ind, new_ind
FROM detail LEFT JOIN top_flags USING (client_id) LEFT JOIN newest USING (client_id)
WHERE top_client_ind IS DISTINCT FROM new_ind

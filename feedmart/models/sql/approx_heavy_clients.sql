SELECT client_id, count(*) AS approx_lines, listed IS NOT NULL AS is_top
FROM investigations LEFT JOIN top_ids USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, listed
HAVING count(*) > 0.002 * (SELECT count(client_id) FROM investigations)

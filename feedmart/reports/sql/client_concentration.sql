SELECT
    client_id,
    count(*) AS inquiries,
    row_number() OVER by_volume AS rank_no,
    sum(count(*)) OVER by_volume / sum(count(*)) OVER () AS cumulative_share,
    listed IS NOT NULL AS is_top
FROM inquiries LEFT JOIN top_ids USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, listed
WINDOW by_volume AS (ORDER BY count(*) DESC, client_id)

SELECT
    line_id, inqr_id, i.client_id, client_name, top_client_ind,
    n.client_id IS NOT NULL AS known_client
FROM investigations AS i
LEFT JOIN client_names AS n ON i.client_id = n.client_id
LEFT JOIN top_flags AS t ON i.client_id = t.client_id

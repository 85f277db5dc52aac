WITH
split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
           unnest([array_to_string(words[place:place + 9], ' ')
                   FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
),
phrases AS (
    SELECT doc_id, width,
           unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id

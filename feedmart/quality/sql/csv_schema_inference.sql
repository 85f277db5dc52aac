WITH cells AS (
    FROM investigations
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, feed_file, landed_at)))
    )
),
kinds AS (
    SELECT
        *,
        try_cast(regexp_extract(text, '^[+-]?\d+$') AS int) AS as_int,
        try_cast(regexp_extract(text, '^[+-]?\d+$') AS bigint) AS as_bigint,
        regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_double,
        regexp_full_match(text, '\d\d-\d\d-\d{4}')
            AND text NOT LIKE '%0000'
            AND try_strptime(text, '%d-%m-%Y') IS NOT NULL AS is_date
    FROM cells
)
SELECT
    feed_file,
    column_name,
    CASE count(text)
        WHEN 0 THEN 'empty'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(*) FILTER (is_double) THEN 'double'
        WHEN count(*) FILTER (is_date) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS non_null,
    count(*) FILTER (regexp_full_match(text, '0\d+')) AS leading_zeros
FROM kinds
GROUP BY feed_file, column_name

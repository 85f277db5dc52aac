WITH cells AS (
    FROM investigations
    UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, feed_file, landed_at))))
),
judged AS (
    SELECT
        *,
        CASE
            WHEN column_name IN ('prpc_lob_seq_id', 'ropn_cn') THEN 10
            WHEN column_name LIKE '%dt' OR column_name = 'inqr_amt_ccy' THEN 20
            WHEN column_name = 'client_id' THEN 50
            ELSE 100
        END AS width,
        regexp_full_match(raw_value, '\d\d-\d\d-\d{4}')
            AND raw_value NOT LIKE '%0000'
            AND try_strptime(raw_value, '%d-%m-%Y') IS NOT NULL AS is_date,
        CASE
            WHEN length(raw_value) > width THEN 'too_long'
            WHEN column_name LIKE '%dt' AND NOT is_date THEN 'bad_date'
            WHEN column_name NOT IN ('prpc_lob_seq_id', 'ropn_cn', 'inqr_amt') THEN NULL
            WHEN NOT regexp_full_match(raw_value, ' *[+-]?\d+ *') THEN 'bad_integer'
            WHEN try_cast(raw_value AS bigint) IS NULL THEN 'out_of_range'
            WHEN column_name <> 'inqr_amt' AND try_cast(raw_value AS smallint) IS NULL
                THEN 'out_of_range'
        END AS reason
    FROM cells
)
SELECT line_id, column_name, feed_file, raw_value, reason FROM judged WHERE reason IS NOT NULL

WITH header AS (
    SELECT [
        'bus_dt', 'prpc_lob_seq_id', 'inqr_id', 'client_id', 'calc_rslv_dt', 'case_entr_dt',
        'frst_rslv_dt', 'last_ropned_dt', 'ropn_cn', 'inqr_amt', 'inqr_amt_ccy', 'case_own_nm'
    ] AS expected
),
split AS (
    SELECT
        *,
        (SELECT expected FROM header) AS expected,
        list_transform(
            string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ','),
            lambda name: lower(trim(name, ' '))
        ) AS names
    FROM investigation_lines
),
files AS (
    SELECT
        feed_file,
        expected,
        coalesce(any_value(names) FILTER (line_no = 1), []) AS found,
        count(*) FILTER (line_no <> 1) AS data_lines,
        count(*) FILTER (line_no <> 1 AND names = expected) AS inner_headers
    FROM split
    GROUP BY ALL
)
SELECT
    feed_file,
    CASE
        WHEN found = expected THEN 'ok'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
        WHEN NOT list_has_any(found, expected) THEN 'no_header'
        ELSE 'mismatch'
    END AS status,
    nullif(
        array_to_string(list_filter(expected, lambda name: NOT list_contains(found, name)), ','), ''
    ) AS missing_columns,
    data_lines,
    inner_headers
FROM files

WITH cells AS (
    FROM investigations UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS('_dt$')))
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(text, ' *(\d\d?-\d\d?-|\d\d?/\d\d?/)\d{4} *')
                AND text NOT LIKE '%0000%'
            THEN try_strptime(replace(trim(text, ' '), '/', '-'), '%d-%m-%Y')::date
        END AS day
    FROM cells
)
SELECT
    line_id,
    max(day) FILTER (field = 'bus_dt') AS bus_dt,
    max(day) FILTER (field = 'calc_rslv_dt') AS calc_rslv_dt,
    max(day) FILTER (field = 'case_entr_dt') AS case_entr_dt,
    max(day) FILTER (field = 'frst_rslv_dt') AS frst_rslv_dt,
    max(day) FILTER (field = 'last_ropned_dt') AS last_ropned_dt,
    (count(*) FILTER (strftime(day, '%d-%m-%Y') <> text))::int AS repaired,
    (count(text) - count(day))::int AS unreadable
FROM parsed
GROUP BY line_id

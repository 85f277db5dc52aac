WITH refused AS (
    SELECT
        line_id,
        feed_file,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}') AS is_csv,
        [
            nullif(if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM investigation_lines ANTI JOIN good_lines USING (line_id)
    WHERE line_no <> 1
),
read AS (
    SELECT
        *,
        [
            if(regexp_full_match(piece, ' *\d\d?(/\d\d?/|-\d\d?-)\d{4} *')
                   AND piece NOT LIKE '%0000%',
               try_strptime(replace(trim(piece), '-', '/'), '%d/%m/%Y')::date, NULL)
            FOR piece IN f
        ] AS dates,
        [try_cast(regexp_extract(piece, '^ *([+-]?\d+) *$', 1) AS bigint) FOR piece IN f] AS numbers
    FROM refused
),
judged AS (
    SELECT
        *,
        is_csv AND list_bool_and(list_transform(
            [20, 10, 100, 50, 20, 20, 20, 20, 10, 100, 20, 100],
            lambda most, i: f[i] IS NULL OR length(f[i]) <= most AND CASE
                WHEN i IN (1, 5, 6, 7, 8) THEN dates[i] IS NOT NULL
                WHEN i IN (2, 9) THEN try_cast(numbers[i] AS smallint) IS NOT NULL
                ELSE i <> 10 OR numbers[i] IS NOT NULL
            END
        )) AS is_good
    FROM read
)
SELECT
    line_id,
    feed_file,
    if(is_good, 'recovered', 'rejected') AS status,
    if(is_good, dates[1], NULL) AS bus_dt,
    if(is_good, f[3], NULL) AS inqr_id,
    if(is_good, f[4], NULL) AS client_id,
    if(is_good, numbers[10], NULL) AS inqr_amt,
    if(is_good, f[12], NULL) AS case_own_nm
FROM judged

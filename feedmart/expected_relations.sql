-- Relations over the raw tables that the statements of expected results have in common.
WITH
-- The lake's lines with unreadable dates and integers as null.
typed AS (
    SELECT
        line_id, feed_file, landed_at, inqr_id, client_id, inqr_amt_ccy, case_own_nm,
        CASE
            WHEN regexp_full_match(COLUMNS('_dt$'), '\d\d-\d\d-\d{4}')
                AND COLUMNS('_dt$') NOT LIKE '%0000'
            THEN try_strptime(COLUMNS('_dt$'), '%d-%m-%Y')::date
        END,
        try_cast(regexp_extract(COLUMNS('_seq_id$|_cn$'), '^ *([+-]?\d+) *$', 1) AS smallint),
        try_cast(regexp_extract(inqr_amt, '^ *([+-]?\d+) *$', 1) AS bigint) AS inqr_amt
    FROM investigations
),
detail AS (
    SELECT
        *,
        (frst_rslv_dt - case_entr_dt)::int AS first_tat,
        (calc_rslv_dt - last_ropned_dt)::int AS last_tat,
        first_tat + last_tat AS turnaround,
        make_timestamp(epoch_us(landed_at))::date AS landed_on,
        strftime(bus_dt, '%Y') AS year,
        strftime(bus_dt, '%m') AS month,
        strftime(bus_dt, '%d') AS day,
        date_trunc('month', bus_dt)::date AS bus_month,
        lower(trim(case_own_nm, ' ')) AS owner,
        upper(trim(inqr_amt_ccy, ' ')) AS currency
    FROM typed
),
summary AS (
    SELECT
        bus_dt,
        client_id,
        sum(turnaround)::bigint AS total_tat,
        avg(turnaround) AS avg_tat,
        sum(inqr_amt)::bigint AS total_value,
        count(inqr_id) AS rslv_cnt
    FROM detail
    GROUP BY ALL
),
inquiries AS (
    SELECT *
    FROM detail
    WHERE inqr_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inqr_id ORDER BY landed_at DESC, line_id DESC) = 1
),
feed_days AS (
    SELECT unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY))::date AS day
    FROM detail
),

client_names AS (
    SELECT client_id, max(client_name) AS client_name FROM clients_all GROUP BY client_id
),
top_flags AS (
    SELECT client_id, max(top_client_ind) AS top_client_ind FROM clients_top GROUP BY client_id
),
top_ids AS (
    SELECT DISTINCT client_id, true AS listed FROM clients_top WHERE top_client_ind = 'Y'
),
client_lists AS (
    SELECT * FROM clients_all_deliveries UNION ALL BY NAME SELECT * FROM clients_all
),
top_lists AS (
    SELECT * FROM clients_top_deliveries UNION ALL BY NAME SELECT * FROM clients_top
),

-- The warehouse's lines: those that fit the stage, then those whose values all read.
staged AS (
    SELECT
        line_id,
        nullif(f[1], '') AS bus_dt,
        nullif(f[2], '') AS prpc_lob_seq_id,
        nullif(f[3], '') AS inqr_id,
        nullif(f[4], '') AS client_id,
        nullif(f[5], '') AS calc_rslv_dt,
        nullif(f[6], '') AS case_entr_dt,
        nullif(f[7], '') AS frst_rslv_dt,
        nullif(f[8], '') AS last_ropned_dt,
        nullif(f[9], '') AS ropn_cn,
        nullif(f[10], '') AS inqr_amt,
        nullif(f[11], '') AS inqr_amt_ccy,
        nullif(f[12], '') AS case_own_nm
    FROM (SELECT *, string_split(line_text, ',') AS f FROM investigation_lines)
    WHERE line_no <> 1
        AND len(f) = 12
        AND list_bool_and(list_transform(
            [20, 10, 100, 50, 20, 20, 20, 20, 10, 100, 20, 100],
            lambda most, i: length(f[i]) <= most
        ))
),
staged_typed AS (
    SELECT
        line_id, inqr_id, client_id, inqr_amt_ccy, case_own_nm,
        CASE
            WHEN regexp_full_match(COLUMNS('_dt$'), '\d\d/\d\d/\d{4}')
                AND COLUMNS('_dt$') NOT LIKE '%0000'
            THEN try_strptime(COLUMNS('_dt$'), '%d/%m/%Y')::date
        END,
        try_cast(regexp_extract(COLUMNS('_seq_id$|_cn$'), '^ *([+-]?\d+) *$', 1) AS smallint),
        try_cast(regexp_extract(inqr_amt, '^ *([+-]?\d+) *$', 1) AS bigint) AS inqr_amt
    FROM staged
),
good_lines AS (
    SELECT t.*
    FROM staged_typed AS t JOIN staged AS s USING (line_id)
    WHERE (t.bus_dt IS NULL) = (s.bus_dt IS NULL)
        AND (t.calc_rslv_dt IS NULL) = (s.calc_rslv_dt IS NULL)
        AND (t.case_entr_dt IS NULL) = (s.case_entr_dt IS NULL)
        AND (t.frst_rslv_dt IS NULL) = (s.frst_rslv_dt IS NULL)
        AND (t.last_ropned_dt IS NULL) = (s.last_ropned_dt IS NULL)
        AND (t.prpc_lob_seq_id IS NULL) = (s.prpc_lob_seq_id IS NULL)
        AND (t.ropn_cn IS NULL) = (s.ropn_cn IS NULL)
        AND (t.inqr_amt IS NULL) = (s.inqr_amt IS NULL)
),
warehouse_detail AS (
    SELECT
        g.*,
        (frst_rslv_dt - case_entr_dt)::int AS first_tat,
        (calc_rslv_dt - last_ropned_dt)::int AS last_tat,
        t.top_client_ind
    FROM good_lines AS g
    LEFT JOIN clients_top AS t
        ON g.client_id = t.client_id AND coalesce(length(t.top_client_ind), 0) <= 1
),

-- The records of the storage notifications.
record_lists AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.Records[*]') END AS items
    FROM feed_events
),
records AS (
    SELECT
        message_id,
        received_at,
        record_no::int AS record_no,
        try_cast(item ->> '$.eventTime' AS timestamptz) AS event_time,
        item ->> '$.eventName' AS event_name,
        item ->> '$.s3.bucket.name' AS bucket_name,
        url_decode(replace(item ->> '$.s3.object.key', '+', ' ')) AS object_key,
        try_cast(regexp_extract(item ->> '$.s3.object.size', '^-?\d+$') AS bigint) AS size_bytes,
        item ->> '$.s3.object.eTag' AS etag,
        starts_with(event_name, 'ObjectCreated:') AS created
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS record_no
        FROM record_lists
    )
)

-- Loads the whole mart with SQL alone, from the CSV folders :transactions, :clients and
-- :top_clients. The rows are those of the lake: every line stays, unreadable values become null.
CREATE TABLE IF NOT EXISTS dim_clients (client_id string, client_name string) USING parquet;
CREATE TABLE IF NOT EXISTS dim_clients_top (client_id string, top_client_ind string) USING parquet;
CREATE TABLE IF NOT EXISTS stg_investigations (
    bus_dt string, prpc_lob_seq_id string, inqr_id string, client_id string,
    calc_rslv_dt string, case_entr_dt string, frst_rslv_dt string, last_ropned_dt string,
    ropn_cn string, inqr_amt string, inqr_amt_ccy string, case_own_nm string
) USING parquet;
CREATE TABLE IF NOT EXISTS fact_detail (
    bus_dt date, prpc_lob_seq_id smallint, inqr_id string, client_id string,
    calc_rslv_dt date, case_entr_dt date, frst_rslv_dt date, last_ropned_dt date,
    ropn_cn smallint, inqr_amt bigint, inqr_amt_ccy string, case_own_nm string,
    first_tat int, last_tat int, top_client_ind string
) USING parquet;
CREATE TABLE IF NOT EXISTS fact_summ (
    bus_dt date, client_id string,
    total_tat bigint, avg_tat double, total_value bigint, rslv_cnt bigint
) USING parquet;

CREATE OR REPLACE FUNCTION feed_date(text string) RETURNS date
    RETURN CASE WHEN text RLIKE '^.{6}(?!0000).{4}$' THEN TRY_TO_DATE(text, 'DD-MM-YYYY') END;
CREATE OR REPLACE FUNCTION feed_integer(text string) RETURNS bigint
    RETURN CASE WHEN text RLIKE r'\A *[+-]?[0-9]+ *\z' THEN TRY_CAST(text AS bigint) END;

TRUNCATE TABLE dim_clients;
COPY dim_clients FROM :clients CSV IGNOREHEADER 1;
TRUNCATE TABLE dim_clients_top;
COPY dim_clients_top FROM :top_clients CSV IGNOREHEADER 1;
TRUNCATE TABLE stg_investigations;
COPY stg_investigations FROM :transactions CSV IGNOREHEADER 1;

TRUNCATE TABLE fact_detail;
INSERT INTO fact_detail BY NAME
WITH typed AS (
    SELECT
        feed_date(bus_dt) AS bus_dt,
        TRY_CAST(feed_integer(prpc_lob_seq_id) AS smallint) AS prpc_lob_seq_id,
        inqr_id,
        client_id,
        feed_date(calc_rslv_dt) AS calc_rslv_dt,
        feed_date(case_entr_dt) AS case_entr_dt,
        feed_date(frst_rslv_dt) AS frst_rslv_dt,
        feed_date(last_ropned_dt) AS last_ropned_dt,
        TRY_CAST(feed_integer(ropn_cn) AS smallint) AS ropn_cn,
        feed_integer(inqr_amt) AS inqr_amt,
        inqr_amt_ccy,
        case_own_nm
    FROM public.stg_investigations
)
SELECT
    typed.*,
    frst_rslv_dt - case_entr_dt AS first_tat,
    calc_rslv_dt - last_ropned_dt AS last_tat,
    listed.top_client_ind
FROM typed
LEFT JOIN public.dim_clients_top AS listed ON listed.client_id = typed.client_id;

INSERT OVERWRITE fact_summ
SELECT bus_dt, client_id, sum(days), avg(days), sum(inqr_amt), count(inqr_id)
FROM (SELECT *, first_tat + last_tat AS days FROM public.fact_detail)
GROUP BY ALL;

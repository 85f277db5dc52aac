WITH described AS (
    SELECT {
        'non_null': count(COLUMNS(*)),
        'null_count': count(*) - count(COLUMNS(*)),
        'mean': avg(try_cast(COLUMNS(*)::varchar AS bigint)),
        'stddev': stddev_samp(try_cast(COLUMNS(*)::varchar AS bigint)),
        'is_number': typeof(min(COLUMNS(*))) LIKE '%INT%',
        'min_value': min(COLUMNS(*))::varchar,
        'max_value': max(COLUMNS(*))::varchar
    }
    FROM (
        SELECT
            bus_dt, prpc_lob_seq_id, inqr_id, client_id, calc_rslv_dt, case_entr_dt, frst_rslv_dt,
            last_ropned_dt, ropn_cn, inqr_amt, inqr_amt_ccy, case_own_nm, first_tat, last_tat
        FROM detail
    )
)
SELECT
    column_name,
    figures.non_null,
    figures.null_count,
    CASE WHEN figures.is_number THEN figures.mean END AS mean,
    CASE WHEN figures.is_number THEN figures.stddev END AS stddev,
    figures.min_value,
    figures.max_value
FROM described UNPIVOT (figures FOR column_name IN (COLUMNS(*)))

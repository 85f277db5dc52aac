SELECT 'fact_detail' AS table_name, year, month, day, count(*) AS row_count
FROM detail
GROUP BY ALL
UNION ALL
SELECT 'fact_summ', year, month, day, count(*)
FROM (SELECT DISTINCT year, month, day, client_id FROM detail)
GROUP BY ALL

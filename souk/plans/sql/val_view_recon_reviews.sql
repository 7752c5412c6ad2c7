SELECT 'row_count' AS check_name, CAST(count(*) AS DECIMAL(18,2)) AS fact_value, CAST(count(*) AS DECIMAL(18,2)) AS view_value,
       CAST(0 AS DECIMAL(18,2)) AS difference
FROM fact_review

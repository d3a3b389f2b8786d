-- The size and the sums of the report @1.
SELECT
    '@1' AS report_name,
    count(*) AS row_count,
    CAST(sum(total_sales) AS DECIMAL(24, 4)) AS sales_sum,
    CAST(sum(total_profit) AS DECIMAL(24, 4)) AS profit_sum
FROM ({{@1}})

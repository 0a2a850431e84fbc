-- late_arrivals_report: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH l AS (
  SELECT transaction_date, total_amount, created_at,
         CASE WHEN date_trunc('hour', created_at) = created_at THEN created_at
              ELSE date_trunc('hour', created_at) + INTERVAL 1 HOUR END AS first_run
  FROM sales_transactions WHERE created_at IS NOT NULL
), late AS (
  SELECT * FROM l WHERE transaction_date < CAST(CAST(first_run AS DATE) - INTERVAL 2 DAY AS TIMESTAMP)
)
SELECT CAST(transaction_date AS DATE) AS metric_date, CAST(COUNT(*) AS BIGINT) AS late_lines,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS late_revenue,
       CAST(MAX(date_sub('hour', transaction_date, created_at)) AS BIGINT) AS max_delay_hours
FROM late GROUP BY 1

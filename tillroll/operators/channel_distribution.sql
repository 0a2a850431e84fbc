-- channel_distribution: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT channel, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS order_count
FROM sales_transactions GROUP BY channel

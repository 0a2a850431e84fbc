-- distinct_channels: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT DISTINCT channel FROM sales_transactions

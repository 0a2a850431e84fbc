-- time_features: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT id, transaction_date, CAST(transaction_date AS DATE) AS date,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(weekofyear(transaction_date) AS INTEGER) AS week,
       CAST(isodow(transaction_date) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(transaction_date) AS INTEGER) AS hour,
       CAST(CASE WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM sales_transactions

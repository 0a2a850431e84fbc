-- date_dimension: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH b AS (SELECT MIN(metric_date) AS lo, MAX(metric_date) AS hi FROM daily_product_metrics),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%B') AS month_name,
       'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
       CAST((dayofyear(date) + dayofweek(CAST(date_trunc('year', date) AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week_number,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday,
       strftime(date, '%A') AS day_name,
       strftime(date, '%Y-%m') AS year_month,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM d

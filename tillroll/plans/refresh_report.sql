-- refresh_report: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH ext AS (
  SELECT s.id, s.transaction_id, s.product_id, s.region_id, s.quantity, s.unit_price,
         s.discount_pct, s.total_amount, s.transaction_date, s.channel, s.customer_segment,
         p.name AS product_name, p.sku, p.cost AS product_cost, p.category_id,
         c.name AS category_name, r.name AS region_name
  FROM sales_transactions s
  JOIN products p ON s.product_id = p.id
  JOIN categories c ON p.category_id = c.id
  JOIN regions r ON s.region_id = r.id
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, id) AS rn FROM ext
  ) WHERE rn = 1
), filled AS (
  SELECT * REPLACE (COALESCE(discount_pct, 0.00) AS discount_pct,
                    COALESCE(customer_segment, 'unknown') AS customer_segment,
                    COALESCE(channel, 'online') AS channel)
  FROM dedup
), valid AS (
  SELECT * REPLACE (CAST(CASE WHEN discount_pct < 0 THEN 0 WHEN discount_pct > 100 THEN 100 ELSE discount_pct END
                         AS DECIMAL(5,2)) AS discount_pct)
  FROM filled WHERE quantity > 0 AND total_amount > 0 AND unit_price > 0
), checked AS (
  SELECT *, CAST(ROUND(unit_price * quantity * (100 - discount_pct) * 0.01, 2) AS DECIMAL(18,2)) AS expected
  FROM valid
), clean AS (
  SELECT * EXCLUDE (expected, total_amount, repaired),
         CAST(CASE WHEN repaired THEN expected ELSE total_amount END AS DECIMAL(18,2)) AS total_amount, repaired
  FROM (SELECT *, abs(total_amount - expected) > total_amount * 0.01 AS repaired FROM checked)
), profit AS (
  SELECT *, CAST(product_cost * quantity AS DECIMAL(18,2)) AS cost_of_goods,
         CAST(total_amount - product_cost * quantity AS DECIMAL(18,2)) AS gross_profit
  FROM clean
), daily AS (
  SELECT product_id, region_id, CAST(transaction_date AS DATE) AS metric_date,
         SUM(total_amount) AS rev, SUM(quantity) AS units, COUNT(*) AS orders,
         SUM(discount_pct) AS disc, COUNT(discount_pct) AS disc_n, SUM(gross_profit) AS gp
  FROM profit GROUP BY 1, 2, 3
), sd AS (
SELECT product_id, region_id, metric_date,
       CAST(rev AS DECIMAL(18,2)) AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold,
       CAST(orders AS BIGINT) AS total_orders,
       CAST((CASE WHEN ((CAST((orders) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 100)) * sign((CAST((orders) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)) + abs((CAST((orders) AS HUGEINT) * 100))) // (2 * abs((CAST((orders) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(18,2)) AS avg_order_value,
       CAST((CASE WHEN ((CAST((disc_n) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((disc) * 100 AS HUGEINT) * 100)) * sign((CAST((disc_n) AS HUGEINT) * 100)) * ((2 * abs((CAST((disc) * 100 AS HUGEINT) * 100)) + abs((CAST((disc_n) AS HUGEINT) * 100))) // (2 * abs((CAST((disc_n) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) AS DECIMAL(12,2)) AS avg_discount_pct,
       CAST(gp AS DECIMAL(18,2)) AS gross_profit,
       CAST(CASE WHEN rev > 0 THEN (CASE WHEN ((CAST((rev) * 100 AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST(((gp) * 100) * 100 AS HUGEINT) * 10000)) * sign((CAST((rev) * 100 AS HUGEINT) * 100)) * ((2 * abs((CAST(((gp) * 100) * 100 AS HUGEINT) * 10000)) + abs((CAST((rev) * 100 AS HUGEINT) * 100))) // (2 * abs((CAST((rev) * 100 AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.01 END) ELSE 0 END AS DECIMAL(12,2)) AS profit_margin
FROM daily
), m AS (
  SELECT CAST(date_trunc('month', metric_date) AS DATE) AS period_start,
         COALESCE(SUM(total_revenue), 0) AS rev, COALESCE(SUM(total_units_sold), 0) AS units,
         COALESCE(SUM(total_orders), 0) AS orders, COALESCE(SUM(gross_profit), 0) AS gp
  FROM sd GROUP BY 1
), k AS (
  SELECT period_start, 'total_revenue' AS kpi_name, CAST(rev AS DECIMAL(24,4)) AS kpi_value, 'USD' AS kpi_unit FROM m
  UNION ALL SELECT period_start, 'total_units_sold', CAST(units AS DECIMAL(24,4)), 'units' FROM m
  UNION ALL SELECT period_start, 'total_orders', CAST(orders AS DECIMAL(24,4)), 'orders' FROM m
  UNION ALL SELECT period_start, 'gross_profit', CAST(gp AS DECIMAL(24,4)), 'USD' FROM m
  UNION ALL SELECT period_start, 'avg_order_value',
         CAST(CASE WHEN orders = 0 THEN 0 ELSE (CASE WHEN ((CAST((orders) AS HUGEINT) * 100)) = 0 THEN NULL ELSE CAST(sign((CAST((rev) * 100 AS HUGEINT) * 10000)) * sign((CAST((orders) AS HUGEINT) * 100)) * ((2 * abs((CAST((rev) * 100 AS HUGEINT) * 10000)) + abs((CAST((orders) AS HUGEINT) * 100))) // (2 * abs((CAST((orders) AS HUGEINT) * 100)))) AS DECIMAL(38,0)) * 0.0001 END) END AS DECIMAL(24,4)), 'USD' FROM m
), overall AS (
SELECT kpi_name, kpi_value, kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end, 'overall' AS dimension_type, 'all' AS dimension_value FROM k
), ck AS (
  SELECT CAST(date_trunc('month', d.metric_date) AS DATE) AS period_start, c.name AS dimension_value,
         SUM(d.total_revenue) AS rev
  FROM sd d JOIN products p ON d.product_id = p.id JOIN categories c ON p.category_id = c.id
  GROUP BY 1, 2
), cat AS (
SELECT 'category_revenue' AS kpi_name, CAST(rev AS DECIMAL(24,4)) AS kpi_value, 'USD' AS kpi_unit, 'monthly' AS period_type, period_start, CAST(last_day(period_start) AS DATE) AS period_end,
       'category' AS dimension_type, dimension_value
FROM ck
), upd AS (SELECT * FROM overall UNION ALL SELECT * FROM cat),
upserted AS (
  SELECT COALESCE(t.kpi_name, u.kpi_name) AS kpi_name,
         CAST(CASE WHEN u.kpi_name IS NOT NULL THEN u.kpi_value ELSE t.kpi_value END AS DECIMAL(24,4)) AS kpi_value,
         CASE WHEN t.kpi_name IS NOT NULL THEN t.kpi_unit ELSE u.kpi_unit END AS kpi_unit,
         COALESCE(t.period_type, u.period_type) AS period_type,
         COALESCE(t.period_start, u.period_start) AS period_start,
         CASE WHEN t.kpi_name IS NOT NULL THEN t.period_end ELSE u.period_end END AS period_end,
         CASE WHEN t.kpi_name IS NOT NULL THEN t.dimension_type ELSE u.dimension_type END AS dimension_type,
         CASE WHEN t.kpi_name IS NOT NULL THEN t.dimension_value ELSE u.dimension_value END AS dimension_value,
         CAST(t.previous_value AS DECIMAL(24,4)) AS previous_value,
         CAST(t.change_pct AS DECIMAL(12,2)) AS change_pct
  FROM kpi_summary t FULL OUTER JOIN upd u
    ON t.kpi_name IS NOT DISTINCT FROM u.kpi_name AND t.period_type IS NOT DISTINCT FROM u.period_type
   AND t.period_start IS NOT DISTINCT FROM u.period_start AND t.dimension_type IS NOT DISTINCT FROM u.dimension_type
   AND t.dimension_value IS NOT DISTINCT FROM u.dimension_value
), changed AS (
SELECT cur.kpi_name, cur.kpi_value, cur.kpi_unit, cur.period_type, cur.period_start, cur.period_end,
       cur.dimension_type, cur.dimension_value,
       CAST(CASE WHEN prev.kpi_name IS NOT NULL THEN prev.kpi_value ELSE cur.previous_value END AS DECIMAL(24,4)) AS previous_value,
       prev.kpi_name IS NOT NULL AS updated,
       CAST(CASE WHEN prev.kpi_name IS NULL THEN cur.change_pct
                 WHEN prev.kpi_value IS NULL OR prev.kpi_value = 0 OR cur.kpi_value IS NULL THEN NULL
                 ELSE (CASE WHEN ((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000)) = 0 THEN NULL ELSE CAST(sign((CAST((((cur.kpi_value - prev.kpi_value)) * 100) * 10000 AS HUGEINT) * 1000000)) * sign((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000)) * ((2 * abs((CAST((((cur.kpi_value - prev.kpi_value)) * 100) * 10000 AS HUGEINT) * 1000000)) + abs((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000))) // (2 * abs((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000)))) AS DECIMAL(38,0)) * 0.01 END) END AS DECIMAL(12,2)) AS change_pct
FROM upserted cur
LEFT JOIN upserted prev
  ON cur.kpi_name = prev.kpi_name AND cur.period_type = prev.period_type
 AND cur.dimension_type = prev.dimension_type AND cur.dimension_value = prev.dimension_value
 AND cur.period_start = CAST(prev.period_start + INTERVAL 1 MONTH AS DATE)
)
SELECT CAST((SELECT COUNT(*) FROM ext) AS BIGINT) AS lines_processed,
       CAST((SELECT COUNT(*) FROM sd) AS BIGINT) AS daily_rows_loaded,
       CAST((SELECT COUNT(*) FROM upd) AS BIGINT) AS kpi_rows_loaded,
       CAST((SELECT COUNT(*) FROM changed WHERE updated) AS BIGINT) AS changes_updated,
       CAST((SELECT COUNT(DISTINCT date_trunc('month', metric_date)) FROM sd) AS INTEGER) AS months_touched

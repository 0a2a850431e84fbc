-- kpi_changes: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT cur.kpi_name, cur.kpi_value, cur.kpi_unit, cur.period_type, cur.period_start, cur.period_end,
       cur.dimension_type, cur.dimension_value,
       CAST(CASE WHEN prev.id IS NOT NULL THEN prev.kpi_value ELSE cur.previous_value END AS DECIMAL(24,4)) AS previous_value,
       CAST(CASE WHEN prev.id IS NULL THEN cur.change_pct
                 WHEN prev.kpi_value IS NULL OR prev.kpi_value = 0 OR cur.kpi_value IS NULL THEN NULL
                 ELSE (CASE WHEN ((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000)) = 0 THEN NULL ELSE CAST(sign((CAST((((cur.kpi_value - prev.kpi_value)) * 100) * 10000 AS HUGEINT) * 1000000)) * sign((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000)) * ((2 * abs((CAST((((cur.kpi_value - prev.kpi_value)) * 100) * 10000 AS HUGEINT) * 1000000)) + abs((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000))) // (2 * abs((CAST((prev.kpi_value) * 10000 AS HUGEINT) * 10000)))) AS DECIMAL(38,0)) * 0.01 END) END AS DECIMAL(12,2)) AS change_pct
FROM kpi_summary cur
LEFT JOIN kpi_summary prev
  ON cur.kpi_name = prev.kpi_name AND cur.period_type = prev.period_type
 AND cur.dimension_type = prev.dimension_type AND cur.dimension_value = prev.dimension_value
 AND cur.period_start = CAST(prev.period_start + INTERVAL 1 MONTH AS DATE)

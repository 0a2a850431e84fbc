-- list_kpis: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT kpi_name, kpi_value, kpi_unit, period_type, period_start, period_end, dimension_type,
       dimension_value, previous_value, change_pct
FROM kpi_summary WHERE kpi_name = 'category_revenue' AND period_type = 'monthly'
ORDER BY period_start DESC, dimension_type NULLS FIRST, dimension_value NULLS FIRST, id LIMIT 100

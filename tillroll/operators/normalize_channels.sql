-- normalize_channels: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
SELECT channel,
       CASE WHEN lower(channel) IN ('online', 'retail', 'wholesale', 'marketplace')
            THEN upper(substr(lower(channel), 1, 1)) || substr(lower(channel), 2) ELSE 'Other' END AS canonical_channel,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM sales_transactions GROUP BY channel

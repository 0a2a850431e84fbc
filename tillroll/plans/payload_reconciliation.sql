-- payload_reconciliation: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH ok AS (
  SELECT payload_id, received_at, CAST(body AS JSON) AS body
  FROM sync_payloads
  WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
), recs AS (
  SELECT payload_id, received_at,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.items') THEN json_extract(body, '$.items[*]')
              WHEN json_type(body) = 'OBJECT' THEN [body]
         END AS arr
  FROM ok
), exploded AS (
  SELECT payload_id, received_at, unnest(arr) AS r, unnest(generate_series(1, len(arr))) AS position
  FROM recs WHERE arr IS NOT NULL AND len(arr) > 0
), latest AS (
  SELECT TRY_CAST(r ->> 'id' AS BIGINT) AS id,
         r ->> 'transaction_id' AS transaction_id,
         TRY_CAST(r ->> 'product_id' AS BIGINT) AS product_id,
         TRY_CAST(r ->> 'region_id' AS BIGINT) AS region_id,
         TRY_CAST(r ->> 'quantity' AS INTEGER) AS quantity,
         TRY_CAST(r ->> 'unit_price' AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(r ->> 'discount_pct' AS DECIMAL(5,2)) AS discount_pct,
         TRY_CAST(r ->> 'total_amount' AS DECIMAL(12,2)) AS total_amount,
         TRY_CAST(r ->> 'transaction_date' AS TIMESTAMP) AS transaction_date,
         r ->> 'channel' AS channel,
         r ->> 'customer_segment' AS customer_segment,
         received_at AS created_at
  FROM exploded
  WHERE json_type(r) = 'OBJECT' AND TRY_CAST(r ->> 'id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(r ->> 'id' AS BIGINT)
                             ORDER BY received_at DESC, payload_id DESC, position DESC) = 1
), landed AS (
  SELECT id, any_value(total_amount) AS total_amount FROM sales_transactions GROUP BY id
)
SELECT COALESCE(p.id, s.id) AS sale_id,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN p.id IS NULL THEN 'extra' ELSE 'total_differs' END AS status,
       p.total_amount AS payload_total, s.total_amount AS landed_total
FROM latest p FULL JOIN landed s ON p.id = s.id
WHERE p.id IS NULL OR s.id IS NULL OR p.total_amount IS DISTINCT FROM s.total_amount

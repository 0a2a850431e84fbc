-- ingest_api_payloads: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH ok AS (
  SELECT payload_id, CAST(body AS JSON) AS body
  FROM api_payloads
  WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
), recs AS (
  SELECT payload_id,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.items') THEN json_extract(body, '$.items[*]')
              WHEN json_type(body) = 'OBJECT' THEN [body]
         END AS arr
  FROM ok
), exploded AS (
  SELECT payload_id, unnest(arr) AS r, unnest(generate_series(1, len(arr))) AS position
  FROM recs WHERE arr IS NOT NULL AND len(arr) > 0
)
SELECT payload_id, CAST(position AS INTEGER) AS position,
       TRY_CAST(r ->> 'id' AS BIGINT) AS id,
       r ->> 'transaction_id' AS transaction_id,
       TRY_CAST(r ->> 'product_id' AS BIGINT) AS product_id,
       TRY_CAST(r ->> 'region_id' AS BIGINT) AS region_id,
       TRY_CAST(r ->> 'quantity' AS INTEGER) AS quantity,
       TRY_CAST(r ->> 'unit_price' AS DECIMAL(10,2)) AS unit_price,
       TRY_CAST(r ->> 'discount_pct' AS DECIMAL(5,2)) AS discount_pct,
       TRY_CAST(r ->> 'total_amount' AS DECIMAL(12,2)) AS total_amount,
       TRY_CAST(r ->> 'transaction_date' AS TIMESTAMP) AS transaction_date,
       r ->> 'channel' AS channel,
       r ->> 'customer_segment' AS customer_segment
FROM exploded
WHERE json_type(r) = 'OBJECT'

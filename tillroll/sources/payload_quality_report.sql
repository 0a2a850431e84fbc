-- payload_quality_report: the same result in plain SQL (DuckDB) over the landed tables; the tests compare the query with it.
WITH p AS (
  SELECT endpoint, body, COALESCE(http_status BETWEEN 200 AND 299, false) AS ok,
         body IS NOT NULL AND json_valid(body) AS valid
  FROM api_payloads
), sized AS (
  SELECT *,
         CASE WHEN NOT ok OR NOT valid THEN 0
              WHEN json_type(CAST(body AS JSON)) = 'ARRAY' THEN json_array_length(CAST(body AS JSON))
              WHEN json_type(CAST(body AS JSON)) = 'OBJECT' AND json_exists(CAST(body AS JSON), '$.items')
                   THEN COALESCE(json_array_length(CAST(body AS JSON), '$.items'), 0)
              WHEN json_type(CAST(body AS JSON)) = 'OBJECT' THEN 1
              ELSE 0 END AS n_records
  FROM p
), per AS (
  SELECT endpoint, CAST(COUNT(*) AS BIGINT) AS payloads, CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
         CAST(COUNT(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_status,
         CAST(COUNT(*) FILTER (WHERE ok AND NOT valid) AS BIGINT) AS unusable_bodies,
         CAST(SUM(n_records) AS BIGINT) AS records
  FROM sized GROUP BY endpoint
), rep AS (
  SELECT endpoint, CAST(SUM(c - 1) AS BIGINT) AS repeated_bodies
  FROM (SELECT endpoint, body, COUNT(*) AS c FROM api_payloads WHERE body IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT per.*, COALESCE(rep.repeated_bodies, 0) AS repeated_bodies FROM per LEFT JOIN rep USING (endpoint)

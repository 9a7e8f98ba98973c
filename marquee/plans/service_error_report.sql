WITH rv AS (SELECT tconst, status, coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS valid, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN body END AS vb FROM record_responses),
r AS (
  SELECT 'records' AS service, tconst,
    CASE WHEN status <> 200 THEN 'http_' || status::VARCHAR
         WHEN NOT valid THEN 'malformed'
         WHEN coalesce(json_extract_string(vb, '$.Response') = 'True', false) = false THEN 'error' END AS failure
  FROM rv
),
x AS (
  SELECT 'text' AS service, tconst, coalesce(split_part(error, ':', 1), 'unknown') AS failure FROM generations WHERE response IS NULL
),
u AS (SELECT * FROM r WHERE failure IS NOT NULL UNION ALL SELECT * FROM x)
SELECT service, failure, count(*) AS calls, count(DISTINCT tconst) AS titles FROM u GROUP BY service, failure

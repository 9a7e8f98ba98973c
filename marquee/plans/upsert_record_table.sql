WITH v AS (SELECT *, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN body END AS vb FROM record_responses),
g AS (SELECT * FROM v WHERE status = 200 AND coalesce(json_extract_string(vb, '$.Response') = 'True', false)),
b AS (SELECT *, fetched_at < TIMESTAMPTZ '2023-04-01 00:00:00+00' AS first_batch FROM g),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, body DESC) AS rn FROM b) WHERE rn = 1)
SELECT tconst, fetched_at, json_extract_string(vb, '$.Genre') AS genre, json_extract_string(vb, '$.Plot') AS plot,
  json_extract_string(vb, '$.Awards') AS awards, json_extract_string(vb, '$.BoxOffice') AS boxoffice, json_extract_string(vb, '$.userRating') AS rating
FROM n

WITH v AS (SELECT *, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN body END AS vb FROM record_responses),
g AS (SELECT * FROM v WHERE status = 200 AND coalesce(json_extract_string(vb, '$.Response') = 'True', false))
SELECT tconst, fetched_at, body FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, body DESC) AS rn FROM g) WHERE rn = 1

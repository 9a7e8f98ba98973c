WITH t AS (SELECT DISTINCT tconst FROM movies),
pairs AS (SELECT tconst, kind FROM t, (VALUES ('plot'), ('awards')) AS k(kind)),
g AS (SELECT DISTINCT * FROM generations),
n AS (SELECT tconst, kind, response,
        row_number() OVER (PARTITION BY tconst, kind ORDER BY fetched_at, response NULLS FIRST, error NULLS FIRST, chunk) AS k FROM g),
s AS (SELECT tconst, kind, min(k) FILTER (WHERE response IS NOT NULL AND k <= 3) AS kk FROM n GROUP BY tconst, kind)
SELECT p.tconst, p.kind, n.response, coalesce(s.kk, 3)::INT AS calls
FROM pairs p LEFT JOIN s ON s.tconst = p.tconst AND s.kind = p.kind
LEFT JOIN n ON n.tconst = p.tconst AND n.kind = p.kind AND n.k = s.kk

WITH t AS (SELECT DISTINCT tconst FROM movies),
w AS (SELECT movie, list(writer ORDER BY seq) AS writers, count(DISTINCT writer) AS nw FROM writing WHERE movie IS NOT NULL GROUP BY movie)
SELECT t.tconst, w.writers, coalesce(w.nw, 0) AS n_writers FROM t LEFT JOIN w ON w.movie = t.tconst

WITH t AS (SELECT DISTINCT tconst FROM movies),
p AS (SELECT tconst, count(*) AS tries, count(response) AS answered FROM (SELECT DISTINCT * FROM generations WHERE kind = 'plot') GROUP BY tconst)
SELECT t.tconst, coalesce(p.tries, 0) AS plot_tries FROM t LEFT JOIN p USING (tconst) WHERE coalesce(p.answered, 0) = 0

WITH l AS (SELECT DISTINCT * FROM movies),
t AS (SELECT DISTINCT tconst FROM l),
w AS (SELECT movie, list(writer ORDER BY seq) AS writers FROM writing WHERE movie IN (SELECT tconst FROM t) GROUP BY movie),
d AS (SELECT movie, list(director ORDER BY seq) AS directors FROM directing WHERE movie IN (SELECT tconst FROM t) GROUP BY movie)
SELECT l.tconst, l.source_file, l._c0,
  CASE WHEN starts_with(l.source_file, 'train-') THEN 'train' WHEN starts_with(l.source_file, 'validation') THEN 'validation' ELSE 'test' END AS split,
  replace(replace(replace(replace(lower(l.primaryTitle), 'á', 'a'), 'é', 'e'), 'ớ', 'o'), 'ú', 'u') AS primaryTitle,
  replace(replace(replace(replace(lower(l.originalTitle), 'á', 'a'), 'é', 'e'), 'ớ', 'o'), 'ú', 'u') AS originalTitle,
  l.startYear, l.endYear, l.runtimeMinutes, l.numVotes, l.label, w.writers, d.directors
FROM l LEFT JOIN w ON w.movie = l.tconst LEFT JOIN d ON d.movie = l.tconst

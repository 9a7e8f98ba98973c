WITH lab AS (
  SELECT tconst, arg_max(label, (source_file, _c0)) AS label,
    floor(('0x' || substr(md5('5:' || tconst), 1, 8))::BIGINT / 4294967296.0 * 5) AS fold
  FROM movies WHERE starts_with(source_file, 'train-') AND label IS NOT NULL GROUP BY tconst),
c AS (SELECT DISTINCT 'writer' AS role, movie, writer AS person FROM writing UNION SELECT DISTINCT 'director', movie, director FROM directing),
r AS (
  SELECT a.role, a.movie, count(*) AS titles, count(*) FILTER (WHERE o.label) AS positive
  FROM c a JOIN c b ON a.role = b.role AND a.person = b.person JOIN lab o ON o.tconst = b.movie LEFT JOIN lab t ON t.tconst = a.movie
  WHERE t.fold IS NULL OR t.fold <> o.fold GROUP BY ALL)
SELECT t.tconst, coalesce(w.titles, 0) AS writer_titles, w.positive / w.titles AS writer_rate,
  coalesce(d.titles, 0) AS director_titles, d.positive / d.titles AS director_rate
FROM (SELECT DISTINCT tconst FROM movies) t
LEFT JOIN r w ON w.movie = t.tconst AND w.role = 'writer' LEFT JOIN r d ON d.movie = t.tconst AND d.role = 'director'

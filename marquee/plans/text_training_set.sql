WITH l AS (SELECT DISTINCT * FROM movies),
lab AS (SELECT tconst, label FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY source_file DESC, _c0 DESC) AS rn
  FROM l WHERE starts_with(source_file, 'train-') AND label IS NOT NULL) WHERE rn = 1),
p AS (SELECT tconst, response FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, response DESC) AS rn
  FROM generations WHERE kind = 'plot' AND response IS NOT NULL) WHERE rn = 1)
SELECT lab.tconst, replace(p.response, chr(10), ' ') AS plot, lab.label::INT AS label FROM lab LEFT JOIN p USING (tconst)

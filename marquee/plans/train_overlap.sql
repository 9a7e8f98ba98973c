WITH l AS (
  SELECT tconst, source_file, _c0, label, trim(lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D'))) AS film, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year,
    CASE WHEN starts_with(source_file, 'train-') THEN 'train' WHEN starts_with(source_file, 'validation') THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT DISTINCT * FROM movies)),
p AS (
  SELECT h.tconst, h.source_file, h._c0, h.split, t.label, CASE WHEN h.tconst = t.tconst THEN 'id' ELSE 'film' END AS match
  FROM l h JOIN l t ON t.split = 'train' AND t.label IS NOT NULL AND (h.tconst = t.tconst OR (h.film = t.film AND h.year = t.year))
  WHERE h.split <> 'train'),
q AS (SELECT h.tconst, h.source_file, h._c0, h.split, t.label, 'film' AS match FROM l h JOIN l t ON t.split = 'train' AND t.label IS NOT NULL AND h.film = t.film AND h.year = t.year WHERE h.split <> 'train'),
i AS (SELECT * FROM p WHERE match = 'id')
SELECT tconst, source_file, _c0, split, match, count(*) AS train_lines, CASE WHEN min(label) = max(label) THEN min(label) END AS known_label
FROM (FROM i UNION ALL FROM q WHERE (source_file, _c0) NOT IN (SELECT (source_file, _c0) FROM i)) GROUP BY ALL

WITH l AS (SELECT DISTINCT * FROM movies)
SELECT tconst, source_file, _c0, lower(primaryTitle) AS primaryTitle, lower(originalTitle) AS originalTitle
FROM l

WITH l AS (SELECT DISTINCT * FROM movies)
SELECT tconst, source_file, _c0,
       replace(replace(replace(replace(lower(primaryTitle), 'á', 'a'), 'é', 'e'), 'ớ', 'o'), 'ú', 'u') AS primaryTitle,
       replace(replace(replace(replace(lower(originalTitle), 'á', 'a'), 'é', 'e'), 'ớ', 'o'), 'ú', 'u') AS originalTitle
FROM l

WITH l AS (SELECT DISTINCT * FROM movies)
SELECT tconst, source_file, _c0,
       try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS startYear
FROM l

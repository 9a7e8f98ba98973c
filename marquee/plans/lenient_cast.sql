WITH l AS (SELECT DISTINCT * FROM movies)
SELECT tconst, source_file, _c0,
       try_cast(trunc(try_cast(trim(startYear) AS DOUBLE)) AS INTEGER) AS startYear,
       try_cast(trunc(try_cast(trim(endYear) AS DOUBLE)) AS INTEGER) AS endYear,
       try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER) AS runtimeMinutes,
       try_cast(trunc(numVotes) AS INTEGER) AS numVotes
FROM l

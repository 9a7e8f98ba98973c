WITH l AS (SELECT DISTINCT * FROM movies)
SELECT tconst, source_file, _c0,
       coalesce(try_cast(trunc(try_cast(trim(startYear) AS DOUBLE)) AS INTEGER), 2012) AS startYear,
       coalesce(try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER), 0) AS runtimeMinutes,
       coalesce(try_cast(trunc(numVotes) AS INTEGER), 0) AS numVotes
FROM l

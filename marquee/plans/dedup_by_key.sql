SELECT tconst, source_file, _c0, primaryTitle, originalTitle, startYear, endYear, runtimeMinutes, numVotes, label
FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, source_file DESC, _c0 DESC) AS rn
  FROM movies
) WHERE rn = 1

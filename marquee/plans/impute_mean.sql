WITH l AS (SELECT DISTINCT * FROM movies),
n AS (SELECT *, try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER) AS rt, try_cast(trunc(numVotes) AS INTEGER) AS v,
             starts_with(source_file, 'train-') AS is_train FROM l),
m AS (SELECT try_cast(trunc(avg(rt)) AS INTEGER) AS m FROM n WHERE is_train)
SELECT tconst, source_file, _c0, coalesce(rt, m) AS runtime FROM n, m

WITH p AS (
  SELECT tconst, length(arg_max(response, (fetched_at, response))) AS plot_length
  FROM generations WHERE kind = 'plot' AND response IS NOT NULL GROUP BY tconst),
l AS (
  SELECT CASE WHEN starts_with(source_file, 'train-') THEN 'train' WHEN starts_with(source_file, 'validation') THEN 'validation' ELSE 'test' END AS split,
    try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year, try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER) AS runtime, trunc(numVotes)::INTEGER AS votes, plot_length
  FROM (SELECT DISTINCT * FROM movies) LEFT JOIN p USING (tconst)),
v AS (SELECT * FROM (SELECT split, year::BIGINT AS year, runtime::BIGINT AS runtime, votes::BIGINT AS votes, plot_length::BIGINT AS plot_length FROM l) UNPIVOT INCLUDE NULLS (x FOR feature IN (year, runtime, votes, plot_length))),
n AS (SELECT feature, split, count(*) FILTER (WHERE x IS NULL) / count(*) AS null_share, count(x) AS known FROM v GROUP BY feature, split),
xs AS (SELECT DISTINCT feature, x FROM v WHERE x IS NOT NULL),
f AS (SELECT a.feature, a.x, v.split, count(*) / any_value(n.known) AS share FROM xs a JOIN v ON v.feature = a.feature AND v.x <= a.x JOIN n ON n.feature = v.feature AND n.split = v.split GROUP BY ALL),
d AS (
  SELECT h.feature, h.split, max(abs(coalesce(s.share, 0) - coalesce(t.share, 0))) AS drift
  FROM n h JOIN n b ON b.feature = h.feature AND b.split = 'train' JOIN xs ON xs.feature = h.feature
  LEFT JOIN f s ON s.feature = h.feature AND s.split = h.split AND s.x = xs.x LEFT JOIN f t ON t.feature = h.feature AND t.split = 'train' AND t.x = xs.x
  WHERE h.split <> 'train' AND h.known > 0 AND b.known > 0 GROUP BY h.feature, h.split)
SELECT h.feature, h.split, h.null_share, b.null_share AS train_null_share, d.drift
FROM n h LEFT JOIN n b ON b.feature = h.feature AND b.split = 'train' LEFT JOIN d ON d.feature = h.feature AND d.split = h.split WHERE h.split <> 'train'

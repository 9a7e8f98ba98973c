WITH l AS (SELECT DISTINCT * FROM movies),
p AS (SELECT DISTINCT tconst, CASE WHEN starts_with(source_file, 'train-') THEN 'train' WHEN starts_with(source_file, 'validation') THEN 'validation' ELSE 'test' END AS split FROM l),
g AS (SELECT tconst, max(CASE WHEN kind = 'plot' THEN 1 ELSE 0 END) AS has_plot, max(CASE WHEN kind = 'awards' THEN 1 ELSE 0 END) AS has_awards
  FROM generations WHERE response IS NOT NULL GROUP BY tconst),
c AS (SELECT tconst, body FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM record_responses WHERE status = 200) WHERE rn = 1),
v AS (SELECT tconst, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN body END AS body FROM c),
r AS (SELECT tconst, coalesce(json_extract_string(body, '$.Response') = 'True', false)
  AND coalesce(list_has_all(json_keys(body), ['Genre','Plot','Actors','Language','Country','Awards','BoxOffice','userRating','Type','Production','userVotes','Year']), false) AS has_record FROM v),
a AS (SELECT p.split, count(*) AS titles, sum(coalesce(g.has_plot, 0)) AS plot, sum(coalesce(g.has_awards, 0)) AS awards,
  count(*) FILTER (WHERE coalesce(r.has_record, false)) AS record
  FROM p LEFT JOIN g USING (tconst) LEFT JOIN r USING (tconst) GROUP BY p.split)
SELECT split, 'plot' AS service, titles::BIGINT AS titles, plot::BIGINT AS covered, plot::DOUBLE / titles AS share FROM a
UNION ALL SELECT split, 'awards', titles::BIGINT, awards::BIGINT, awards::DOUBLE / titles FROM a
UNION ALL SELECT split, 'record', titles::BIGINT, record::BIGINT, record::DOUBLE / titles FROM a

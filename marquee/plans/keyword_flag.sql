WITH t AS (SELECT DISTINCT tconst FROM movies),
c AS (SELECT tconst, body FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM record_responses WHERE status = 200) WHERE rn = 1),
j AS (SELECT t.tconst, c.body FROM t LEFT JOIN c USING (tconst)),
v AS (SELECT tconst, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN body END AS body FROM j),
g AS (SELECT tconst, body, coalesce(json_extract_string(body, '$.Response') = 'True', false) AS good,
  coalesce(list_has_all(json_keys(body), ['Genre','Plot','Actors','Language','Country','Awards','BoxOffice','userRating','Type','Production','userVotes','Year']), false) AS complete FROM v),
r AS (SELECT tconst, CASE WHEN good AND complete THEN json_extract_string(body, '$.Awards') END AS awards_text FROM g)
SELECT tconst, awards_text, CASE WHEN contains(awards_text, 'win') OR contains(awards_text, 'won') THEN 1 ELSE 0 END AS flag FROM r

WITH c AS (SELECT movie, writer AS person, 'writer' AS role FROM writing WHERE writer IS NOT NULL
  UNION ALL SELECT movie, director AS person, 'director' AS role FROM directing WHERE director IS NOT NULL),
p AS (SELECT role, person, count(*) AS rows, count(DISTINCT movie) AS titles FROM c GROUP BY role, person),
t AS (SELECT role, count(*) AS role_rows, count(DISTINCT movie) AS role_titles FROM c GROUP BY role),
r AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY rows DESC, person) AS rank FROM p)
SELECT r.role, r.rank::BIGINT AS rank, r.person, r.rows::BIGINT AS rows, r.titles::BIGINT AS titles,
  r.rows::DOUBLE / nullif(t.role_rows, 0) AS row_share, r.titles::DOUBLE / nullif(t.role_titles, 0) AS title_share
FROM r JOIN t USING (role) WHERE r.rank <= 20

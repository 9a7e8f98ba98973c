WITH tt AS (SELECT DISTINCT tconst FROM movies WHERE starts_with(source_file, 'train-')),
p AS (SELECT tconst, response FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, response DESC) AS rn
  FROM generations WHERE kind = 'plot' AND response IS NOT NULL) WHERE rn = 1),
tp AS (SELECT tt.tconst, replace(p.response, chr(10), ' ') AS plot FROM tt JOIN p USING (tconst)),
ln AS (SELECT length(plot) AS len FROM tp),
mm AS (SELECT min(len) AS lo, max(len) AS hi FROM ln),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((len - lo) * 20 / (hi - lo))::INT + 1, 20) END AS bin FROM ln, mm),
g AS (SELECT range::INT AS bin FROM range(1, 21)),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin, coalesce(c.n, 0) AS n, mm.lo::INT AS min_len, mm.hi::INT AS max_len FROM g LEFT JOIN c USING (bin), mm

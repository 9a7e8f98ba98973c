WITH l AS (
  SELECT source_file, _c0, lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS y
  FROM (SELECT DISTINCT * FROM movies)),
w AS (SELECT DISTINCT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year FROM wiki_films),
g AS (SELECT arg_min(y - release_year, (abs(y - release_year), release_year)) AS gap FROM l JOIN w USING (k) WHERE y IS NOT NULL GROUP BY source_file, _c0),
c AS (SELECT gap, count(*) AS lines FROM g GROUP BY gap)
SELECT gap, lines, (SELECT sum(o.lines) FROM c o WHERE abs(o.gap) <= abs(c.gap))::DOUBLE / (SELECT sum(lines) FROM c) AS within_share FROM c

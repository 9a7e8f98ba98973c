WITH t AS (
  SELECT tconst, lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(primaryTitle,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS y, try_cast(trunc(try_cast(trim(runtimeMinutes) AS DOUBLE)) AS INTEGER) AS r
  FROM movies QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY numVotes DESC NULLS LAST, source_file DESC, _c0 DESC) = 1),
b AS (
  SELECT tconst, body FROM record_responses
  WHERE status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.Response') = 'True'
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, body DESC) = 1),
j AS (
  SELECT tconst, try_cast(trunc(try_cast(trim(json_extract_string(body, '$.Year')) AS DOUBLE)) AS INTEGER) AS y,
    try_cast(trunc(try_cast(trim(regexp_replace(json_extract_string(body, '$.Runtime'), ' min$', '')) AS DOUBLE)) AS INTEGER) AS r,
    nullif(nullif(json_extract_string(body, '$.Genre'), 'N/A'), '') AS g, nullif(nullif(json_extract_string(body, '$.Plot'), 'N/A'), '') AS p FROM b),
x AS (
  SELECT tconst, replace(response, chr(10), ' ') AS p FROM generations WHERE kind = 'plot' AND response IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, response DESC) = 1),
w AS (
  SELECT lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(title,'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D')) AS k, release_year, nullif(nullif(genre, 'N/A'), '') AS g, nullif(nullif(plot, 'N/A'), '') AS p FROM wiki_films
  QUALIFY row_number() OVER (PARTITION BY k, release_year ORDER BY wiki_page DESC, genre DESC NULLS LAST, plot DESC NULLS LAST) = 1),
a AS (
  SELECT t.tconst, t.y AS ty, j.y AS jy, t.r AS tr, j.r AS jr, CASE WHEN lower(w.g) <> 'unknown' THEN w.g END AS wg, CASE WHEN lower(j.g) <> 'unknown' THEN j.g END AS jg,
    w.p AS wp, j.p AS jp, nullif(nullif(x.p, 'N/A'), '') AS xp
  FROM t LEFT JOIN j USING (tconst) LEFT JOIN x USING (tconst) LEFT JOIN w ON w.k = t.k AND w.release_year = coalesce(t.y, j.y))
SELECT tconst, coalesce(ty, jy) AS year, CASE WHEN ty IS NOT NULL THEN 'titles' WHEN jy IS NOT NULL THEN 'records' END AS year_source,
  coalesce(tr, jr) AS runtime, CASE WHEN tr IS NOT NULL THEN 'titles' WHEN jr IS NOT NULL THEN 'records' END AS runtime_source,
  coalesce(wg, jg) AS genre, CASE WHEN wg IS NOT NULL THEN 'encyclopedia' WHEN jg IS NOT NULL THEN 'records' END AS genre_source,
  coalesce(wp, jp, xp) AS plot, CASE WHEN wp IS NOT NULL THEN 'encyclopedia' WHEN jp IS NOT NULL THEN 'records' WHEN xp IS NOT NULL THEN 'text' END AS plot_source
FROM a

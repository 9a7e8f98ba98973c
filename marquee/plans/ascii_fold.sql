WITH t AS (
  SELECT primaryTitle AS x FROM movies
  UNION SELECT originalTitle FROM movies
  UNION SELECT title FROM wiki_films
)
SELECT x,
  lower(replace(replace(replace(replace(replace(replace(
    strip_accents(
      replace(replace(replace(replace(replace(replace(replace(replace(x,
        'ß', 'ss'), 'ẞ', 'SS'), 'œ', 'oe'), 'Œ', 'OE'), 'æ', 'ae'), 'Æ', 'AE'), 'þ', 'th'), 'Þ', 'TH')),
    'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D')) AS folded
FROM t WHERE x IS NOT NULL

WITH t AS (SELECT DISTINCT tconst FROM movies),
tt AS (SELECT DISTINCT tconst FROM movies WHERE starts_with(source_file, 'train-')),
p AS (SELECT tconst, response FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, response DESC) AS rn
  FROM generations WHERE kind = 'plot' AND response IS NOT NULL) WHERE rn = 1),
d AS (SELECT t.tconst, list_transform(regexp_extract_all(coalesce(replace(p.response, chr(10), ' '), ''), '[\pL\p{Nd}]+'), lambda x: lower(x)) AS toks
      FROM t LEFT JOIN p USING (tconst)),
occ AS (SELECT unnest(toks) AS token FROM d WHERE tconst IN (SELECT tconst FROM tt)),
vocab AS (SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) + 3)::INT AS id FROM occ GROUP BY token),
ex AS (SELECT tconst, unnest(toks[1:126]) AS token, generate_subscripts(toks[1:126], 1) AS pos FROM d),
enc AS (SELECT ex.tconst, list(coalesce(vocab.id, 3) ORDER BY ex.pos) AS core FROM ex LEFT JOIN vocab USING (token) GROUP BY ex.tconst),
j AS (SELECT d.tconst, coalesce(enc.core, []::INT[]) AS core FROM d LEFT JOIN enc USING (tconst))
SELECT tconst,
  list_concat([1], core, [2], list_transform(range(126 - len(core)), lambda x: 0)) AS ids,
  list_concat(list_transform(range(len(core) + 2), lambda x: 1), list_transform(range(126 - len(core)), lambda x: 0)) AS mask
FROM j

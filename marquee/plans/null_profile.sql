SELECT * FROM (VALUES
  ('tconst', 'string', (SELECT count(tconst) FROM movies), (SELECT count(*) FROM movies)),
  ('source_file', 'string', (SELECT count(source_file) FROM movies), (SELECT count(*) FROM movies)),
  ('_c0', 'int', (SELECT count(_c0) FROM movies), (SELECT count(*) FROM movies)),
  ('primaryTitle', 'string', (SELECT count(primaryTitle) FROM movies), (SELECT count(*) FROM movies)),
  ('originalTitle', 'string', (SELECT count(originalTitle) FROM movies), (SELECT count(*) FROM movies)),
  ('startYear', 'string', (SELECT count(startYear) FROM movies), (SELECT count(*) FROM movies)),
  ('endYear', 'string', (SELECT count(endYear) FROM movies), (SELECT count(*) FROM movies)),
  ('runtimeMinutes', 'string', (SELECT count(runtimeMinutes) FROM movies), (SELECT count(*) FROM movies)),
  ('numVotes', 'double', (SELECT count(numVotes) FROM movies), (SELECT count(*) FROM movies)),
  ('label', 'boolean', (SELECT count(label) FROM movies), (SELECT count(*) FROM movies))
) AS t(column_name, type_name, non_null, "rows")

WITH l AS (SELECT DISTINCT * FROM movies),
y AS (
  SELECT tconst, source_file, _c0,
         try_cast(trunc(try_cast(trim(coalesce(nullif(startYear, '\N'), nullif(endYear, '\N'))) AS DOUBLE)) AS INTEGER) AS year
  FROM l
)
SELECT tconst, source_file, _c0, year,
  CASE WHEN year BETWEEN 1915 AND 1929 THEN 1 ELSE 0 END AS y_1915_1929,
  CASE WHEN year BETWEEN 1930 AND 1939 THEN 1 ELSE 0 END AS y_1930_1939,
  CASE WHEN year BETWEEN 1940 AND 1949 THEN 1 ELSE 0 END AS y_1940_1949,
  CASE WHEN year BETWEEN 1950 AND 1959 THEN 1 ELSE 0 END AS y_1950_1959,
  CASE WHEN year BETWEEN 1960 AND 1969 THEN 1 ELSE 0 END AS y_1960_1969,
  CASE WHEN year BETWEEN 1970 AND 1979 THEN 1 ELSE 0 END AS y_1970_1979,
  CASE WHEN year BETWEEN 1980 AND 1989 THEN 1 ELSE 0 END AS y_1980_1989,
  CASE WHEN year BETWEEN 1990 AND 1999 THEN 1 ELSE 0 END AS y_1990_1999,
  CASE WHEN year BETWEEN 2000 AND 2009 THEN 1 ELSE 0 END AS y_2000_2009,
  CASE WHEN year BETWEEN 2010 AND 2019 THEN 1 ELSE 0 END AS y_2010_2019,
  CASE WHEN year BETWEEN 2020 AND 2023 THEN 1 ELSE 0 END AS y_2020_2023
FROM y

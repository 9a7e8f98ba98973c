SELECT tconst, kind, fetched_at, replace(response, chr(10), ' ') AS text FROM (SELECT DISTINCT * FROM generations WHERE response IS NOT NULL)

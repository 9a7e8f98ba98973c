WITH r AS (SELECT replace(replace(replace(replace(replace(replace(replace(coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(genre),'film ',''),' in ',' '),' of ',' '),'.',''),'world war ii','war'),'biopic','biography'),'kung fu','kungfu'),'3-d','3d'),'neo-noir','noir'),'unknown'),'/',', '),' ,',','),', ',','),'-',' '),'sci fi','sci-fi'),' ',','),'martial,arts','martial arts') AS rewritten FROM wiki_films),
t AS (SELECT unnest(list_filter(string_split(rewritten, ','), lambda x, i: NOT list_contains(['', ' ', '&', 'on', 'the', 'i', 'sf', 'jidaigeki', 'drama[not', 'given]'], x) AND list_position(string_split(rewritten, ','), x) = i)) AS tag FROM r)
SELECT tag, count(*) AS n_rows FROM t GROUP BY tag

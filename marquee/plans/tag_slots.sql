WITH r AS (SELECT genre, replace(replace(replace(replace(replace(replace(replace(coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(genre),'film ',''),' in ',' '),' of ',' '),'.',''),'world war ii','war'),'biopic','biography'),'kung fu','kungfu'),'3-d','3d'),'neo-noir','noir'),'unknown'),'/',', '),' ,',','),', ',','),'-',' '),'sci fi','sci-fi'),' ',','),'martial,arts','martial arts') AS rewritten FROM (SELECT DISTINCT genre FROM wiki_films)),
t AS (SELECT genre, list_filter(string_split(rewritten, ','), lambda x, i: NOT list_contains(['', ' ', '&', 'on', 'the', 'i', 'sf', 'jidaigeki', 'drama[not', 'given]'], x) AND list_position(string_split(rewritten, ','), x) = i) AS tags FROM r),
k AS (SELECT genre, list_filter(tags, lambda x: list_contains(['drama', 'horror', 'biography', 'noir', 'comedy', 'unknown', 'sci-fi'], x)) AS kept FROM t)
SELECT genre, kept[1] AS slot_1, kept[2] AS slot_2, kept[3] AS slot_3, kept[4] AS slot_4, kept[5] AS slot_5, kept[6] AS slot_6, kept[7] AS slot_7 FROM k

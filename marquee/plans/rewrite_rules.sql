SELECT genre, replace(replace(replace(replace(replace(replace(replace(coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(lower(genre),'film ',''),' in ',' '),' of ',' '),'.',''),'world war ii','war'),'biopic','biography'),'kung fu','kungfu'),'3-d','3d'),'neo-noir','noir'),'unknown'),'/',', '),' ,',','),', ',','),'-',' '),'sci fi','sci-fi'),' ',','),'martial,arts','martial arts') AS rewritten FROM (SELECT DISTINCT genre FROM wiki_films)

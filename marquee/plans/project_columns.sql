SELECT title AS primaryTitle, release_year AS startYear, genre AS Genre, 'encyclopedia' AS source FROM wiki_films

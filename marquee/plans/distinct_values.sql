SELECT genre, count(*) AS n FROM wiki_films GROUP BY genre

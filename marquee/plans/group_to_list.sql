SELECT movie, list(director ORDER BY seq) AS directors, count(*)::INT AS n FROM directing WHERE movie IS NOT NULL GROUP BY movie

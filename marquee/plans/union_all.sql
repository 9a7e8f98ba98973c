SELECT seq, movie, writer AS person, 'writer' AS role FROM writing
UNION ALL SELECT seq, movie, director AS person, 'director' AS role FROM directing

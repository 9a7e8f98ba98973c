SELECT * FROM movies WHERE source_file = 'validation_hidden.csv'

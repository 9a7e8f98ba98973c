WITH l AS (SELECT DISTINCT * FROM movies)
SELECT tconst, source_file, _c0,
  'Give me a roughly 100 words plot of the ' || coalesce(primaryTitle, 'None') || ' from ' || coalesce(startYear, 'None')
    || ' that has a duration of ' || coalesce(runtimeMinutes, 'None') || ' minutes' AS plot_prompt,
  'Did the movie ' || coalesce(primaryTitle, originalTitle, 'None') || ' from ' || coalesce(startYear, 'None')
    || ' with a runtime of ' || coalesce(runtimeMinutes, 'None')
    || ' win any awards? Please only answer with Yes if it won any awards or with No if it did not.' AS awards_prompt
FROM l

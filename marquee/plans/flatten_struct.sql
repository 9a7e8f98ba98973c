SELECT tconst, fetched_at, status, json_extract_string(body, '$.Genre') AS genre, json_extract_string(body, '$.Plot') AS plot, json_extract_string(body, '$.Actors') AS actors, json_extract_string(body, '$.Language') AS language, json_extract_string(body, '$.Country') AS country, json_extract_string(body, '$.Awards') AS awards, json_extract_string(body, '$.BoxOffice') AS boxoffice, json_extract_string(body, '$.userRating') AS rating, json_extract_string(body, '$.Type') AS entry_type, json_extract_string(body, '$.Production') AS production, json_extract_string(body, '$.userVotes') AS user_votes, json_extract_string(body, '$.Year') AS release_year FROM (
  SELECT tconst, fetched_at, status, CASE WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) THEN body END AS body FROM record_responses
)

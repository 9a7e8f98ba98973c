SELECT date_trunc('hour', fetched_at) AS window_start, status, count(*) AS calls FROM record_responses GROUP BY 1, 2

-- The first thousand users by id with their picker label.
WITH u AS (SELECT DISTINCT * FROM users)
SELECT user_id, CAST(user_id AS VARCHAR) || ': ' || coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS label
FROM u ORDER BY user_id LIMIT 1000

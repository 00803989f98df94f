-- Distinct first and last names relative to the number of users (NULL counts as a name).
WITH u AS (SELECT DISTINCT * FROM users),
n AS (SELECT 'first' AS name_kind, first_name AS v FROM u UNION ALL SELECT 'last', last_name FROM u)
SELECT name_kind, count(DISTINCT coalesce(v, chr(0) || 'null')) AS distinct_names,
       (SELECT count(DISTINCT user_id) FROM users) AS user_count,
       count(DISTINCT coalesce(v, chr(0) || 'null')) / (SELECT count(DISTINCT user_id) FROM users) AS ratio
FROM n GROUP BY name_kind

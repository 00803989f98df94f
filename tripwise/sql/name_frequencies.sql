-- The ten most frequent first and last names among distinct users.
WITH u AS (SELECT DISTINCT * FROM users),
n AS (SELECT 'first' AS name_kind, first_name AS name_value FROM u
      UNION ALL SELECT 'last', last_name FROM u),
c AS (SELECT name_kind, name_value, count(*) AS user_count FROM n GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY name_kind ORDER BY user_count DESC, name_value NULLS FIRST) rk FROM c)
SELECT name_kind, name_value, user_count, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10

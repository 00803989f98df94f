-- Users ranked by shared preference (type, value) pairs, every pair compared.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
                 FROM user_preferences) WHERE rn = 1 AND user_id IN (SELECT user_id FROM users)),
lists AS (
  SELECT user_id, travel_style, preferred_budget_category,
    CASE WHEN json_valid(preferred_climates) AND json_type(preferred_climates) = 'ARRAY'
         THEN CAST(json_extract_string(preferred_climates, '$[*]') AS VARCHAR[]) END AS climates,
    CASE WHEN json_valid(preferred_activities) AND json_type(preferred_activities) = 'ARRAY'
         THEN CAST(json_extract_string(preferred_activities, '$[*]') AS VARCHAR[]) END AS activities
  FROM cur),
items AS (
  SELECT DISTINCT user_id, item FROM (
    SELECT user_id, 'style:' || lower(trim(travel_style)) item FROM lists WHERE length(trim(travel_style)) > 0
    UNION ALL SELECT user_id, 'budget:' || lower(trim(preferred_budget_category)) FROM lists
      WHERE length(trim(preferred_budget_category)) > 0
    UNION ALL SELECT user_id, 'climate:' || lower(trim(c)) FROM (SELECT user_id, unnest(climates) c FROM lists)
      WHERE length(trim(c)) > 0
    UNION ALL SELECT user_id, 'activity:' || lower(trim(a)) FROM (SELECT user_id, unnest(activities) a FROM lists)
      WHERE length(trim(a)) > 0)),
p AS (SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS shared
      FROM items a JOIN items b ON a.item = b.item AND a.user_id <> b.user_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, neighbor_id) rk FROM p)
SELECT user_id, neighbor_id, shared, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 30

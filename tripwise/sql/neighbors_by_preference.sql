-- Users sharing whole preference attributes, every pair compared.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
                 FROM user_preferences) WHERE rn = 1 AND user_id IN (SELECT user_id FROM users)),
p AS (
  SELECT user_id,
    list_sort(list_distinct(list_filter(list_transform(
      CASE WHEN json_valid(preferred_climates) AND json_type(preferred_climates) = 'ARRAY'
           THEN CAST(json_extract_string(preferred_climates, '$[*]') AS VARCHAR[]) END,
      lambda x: lower(trim(x))), lambda x: length(x) > 0))) AS climates,
    list_sort(list_distinct(list_filter(list_transform(
      CASE WHEN json_valid(preferred_activities) AND json_type(preferred_activities) = 'ARRAY'
           THEN CAST(json_extract_string(preferred_activities, '$[*]') AS VARCHAR[]) END,
      lambda x: lower(trim(x))), lambda x: length(x) > 0))) AS activities,
    nullif(lower(trim(travel_style)), '') AS style, nullif(lower(trim(preferred_budget_category)), '') AS budget
  FROM cur),
m AS (
  SELECT a.user_id, b.user_id AS neighbor_id,
    (CASE WHEN len(a.climates) > 0 AND a.climates = b.climates THEN 1 ELSE 0 END
     + CASE WHEN len(a.activities) > 0 AND a.activities = b.activities THEN 1 ELSE 0 END
     + CASE WHEN a.style = b.style THEN 1 ELSE 0 END + CASE WHEN a.budget = b.budget THEN 1 ELSE 0 END) AS matches
  FROM p a JOIN p b ON a.user_id <> b.user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY matches DESC, neighbor_id) rk FROM m WHERE matches > 0)
SELECT user_id, neighbor_id, CAST(matches AS INTEGER) AS matches, CAST(rk AS INTEGER) AS rank, 1.0 AS similarity
FROM r WHERE rk <= 20

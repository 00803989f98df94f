-- Destinations whose climate is preferred or NULL; every destination for users without climates.
WITH u AS (SELECT DISTINCT user_id FROM users),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
                       FROM user_preferences) WHERE rn = 1),
p AS (SELECT u.user_id,
        coalesce(list_filter(list_transform(
          CASE WHEN json_valid(c.preferred_climates) AND json_type(c.preferred_climates) = 'ARRAY'
               THEN CAST(json_extract_string(c.preferred_climates, '$[*]') AS VARCHAR[]) END,
          lambda x: lower(trim(x))), lambda x: length(x) > 0), []) AS climates
      FROM u LEFT JOIN cur c USING (user_id)),
d AS (SELECT destination_id, lower(trim(climate_type)) AS climate FROM destinations)
SELECT p.user_id, d.destination_id,
  CAST(CASE WHEN d.climate IS NOT NULL AND list_contains(p.climates, d.climate) THEN 1 ELSE 0 END AS INTEGER) AS preference_score
FROM p CROSS JOIN d
WHERE len(p.climates) = 0 OR d.climate IS NULL OR list_contains(p.climates, d.climate)

-- Every user's profile with current preferences, parsed lists and ages on 2024-02-01.
WITH u AS (SELECT DISTINCT * FROM users),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
                       FROM user_preferences) WHERE rn = 1)
SELECT u.user_id, u.first_name, u.last_name, u.email, u.country_of_residence, u.loyalty_tier,
  CAST(floor((DATE '2024-02-01' - u.date_of_birth) / 365) AS INTEGER) AS age_days365,
  CAST(2024 - year(u.date_of_birth)
       - CASE WHEN (2 < month(u.date_of_birth)) OR (2 = month(u.date_of_birth) AND 1 < day(u.date_of_birth)) THEN 1 ELSE 0 END
       AS INTEGER) AS age_exact,
  c.preferred_hotel_stars, c.preferred_budget_category, c.travel_style,
  coalesce(CASE WHEN json_valid(c.preferred_activities) AND json_type(c.preferred_activities) = 'ARRAY'
    THEN CAST(json_extract_string(c.preferred_activities, '$[*]') AS VARCHAR[]) END, []) AS preferred_activities,
  coalesce(CASE WHEN json_valid(c.preferred_climates) AND json_type(c.preferred_climates) = 'ARRAY'
    THEN CAST(json_extract_string(c.preferred_climates, '$[*]') AS VARCHAR[]) END, []) AS preferred_climates
FROM u LEFT JOIN cur c USING (user_id)

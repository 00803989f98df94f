-- Which recommender serves each user.
WITH u AS (SELECT DISTINCT user_id FROM users),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
                       FROM user_preferences) WHERE rn = 1),
lists AS (SELECT user_id, travel_style, preferred_budget_category,
    coalesce(list_filter(list_transform(CASE WHEN json_valid(preferred_climates) AND json_type(preferred_climates) = 'ARRAY'
      THEN CAST(json_extract_string(preferred_climates, '$[*]') AS VARCHAR[]) END, lambda x: lower(trim(x))),
      lambda x: length(x) > 0), []) AS climates,
    coalesce(list_filter(list_transform(CASE WHEN json_valid(preferred_activities) AND json_type(preferred_activities) = 'ARRAY'
      THEN CAST(json_extract_string(preferred_activities, '$[*]') AS VARCHAR[]) END, lambda x: lower(trim(x))),
      lambda x: length(x) > 0), []) AS activities
  FROM cur WHERE user_id IN (SELECT user_id FROM users)),
items AS (SELECT DISTINCT user_id, item FROM (
    SELECT user_id, 'style:' || lower(trim(travel_style)) item FROM lists WHERE length(trim(travel_style)) > 0
    UNION ALL SELECT user_id, 'budget:' || lower(trim(preferred_budget_category)) FROM lists
      WHERE length(trim(preferred_budget_category)) > 0
    UNION ALL SELECT user_id, 'climate:' || c FROM (SELECT user_id, unnest(climates) c FROM lists)
    UNION ALL SELECT user_id, 'activity:' || a FROM (SELECT user_id, unnest(activities) a FROM lists))),
nb AS (SELECT DISTINCT a.user_id FROM items a JOIN items b ON a.item = b.item AND a.user_id <> b.user_id),
vis AS (SELECT DISTINCT b.user_id FROM hotel_bookings hb JOIN bookings b USING (booking_id) JOIN hotels h USING (hotel_id)
        WHERE h.destination_id IN (SELECT destination_id FROM destinations)
        UNION SELECT DISTINCT b.user_id FROM tour_bookings tb JOIN bookings b USING (booking_id) JOIN tours t USING (tour_id)
        WHERE t.destination_id IN (SELECT destination_id FROM destinations)),
ic AS (SELECT user_id, count(DISTINCT interaction_id) n FROM user_interactions GROUP BY 1),
f AS (SELECT u.user_id, vis.user_id IS NOT NULL AS has_visits,
        coalesce(len(l.climates) > 0 OR len(l.activities) > 0 OR l.travel_style IS NOT NULL, false) AS has_preferences,
        coalesce(ic.n, 0) AS interaction_count, nb.user_id IS NOT NULL AS has_neighbors
      FROM u LEFT JOIN vis USING (user_id) LEFT JOIN lists l USING (user_id) LEFT JOIN ic USING (user_id)
      LEFT JOIN nb USING (user_id))
SELECT user_id, has_visits, has_preferences, interaction_count, has_visits AND interaction_count >= 5 AS enough_interactions,
  has_neighbors, CASE WHEN has_visits OR has_preferences THEN 'hybrid' WHEN has_neighbors THEN 'collaborative'
                      ELSE 'cold_start' END AS route
FROM f

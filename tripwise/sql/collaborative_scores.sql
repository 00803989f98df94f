-- Collaborative score of every unvisited destination, from merged neighbors' additive affinities.
WITH visit_any AS (
  SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
  JOIN hotels h USING (hotel_id) WHERE h.destination_id IN (SELECT destination_id FROM destinations)
  UNION SELECT DISTINCT b.user_id, t.destination_id FROM tour_bookings tb JOIN bookings b USING (booking_id)
  JOIN tours t USING (tour_id) WHERE t.destination_id IN (SELECT destination_id FROM destinations)),
visit_done AS (
  SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
  JOIN hotels h USING (hotel_id) WHERE b.booking_status = 'completed' AND h.destination_id IN (SELECT destination_id FROM destinations)
  UNION SELECT DISTINCT b.user_id, t.destination_id FROM tour_bookings tb JOIN bookings b USING (booking_id)
  JOIN tours t USING (tour_id) WHERE b.booking_status = 'completed' AND t.destination_id IN (SELECT destination_id FROM destinations)),
cur9 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
                 FROM user_preferences) WHERE rn = 1 AND user_id IN (SELECT user_id FROM users)),
p9 AS (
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
  FROM cur9),
m9 AS (
  SELECT a.user_id, b.user_id AS neighbor_id,
    (CASE WHEN len(a.climates) > 0 AND a.climates = b.climates THEN 1 ELSE 0 END
     + CASE WHEN len(a.activities) > 0 AND a.activities = b.activities THEN 1 ELSE 0 END
     + CASE WHEN a.style = b.style THEN 1 ELSE 0 END + CASE WHEN a.budget = b.budget THEN 1 ELSE 0 END) AS matches
  FROM p9 a JOIN p9 b ON a.user_id <> b.user_id),
r9 AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY matches DESC, neighbor_id) rk FROM m9 WHERE matches > 0),
pref_nb AS (SELECT user_id, neighbor_id FROM r9 WHERE rk <= 20)
,
hist_pairs AS (SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS shared_count
  FROM visit_done a JOIN visit_done b ON a.destination_id = b.destination_id AND a.user_id <> b.user_id GROUP BY 1, 2),
hist_nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, neighbor_id) rk
  FROM hist_pairs) WHERE rk <= 10),
n_pref AS (SELECT user_id, count(*) n FROM pref_nb GROUP BY 1),
needy AS (SELECT DISTINCT v.user_id FROM visit_any v LEFT JOIN n_pref USING (user_id) WHERE coalesce(n_pref.n, 0) < 10),
merged AS (
  SELECT user_id, neighbor_id, 1.0 AS similarity, 'preference' AS source FROM pref_nb
  UNION ALL
  SELECT h.user_id, h.neighbor_id, h.shared_count / max(h.shared_count) OVER (PARTITION BY h.user_id), 'history'
  FROM hist_nb h WHERE h.user_id IN (SELECT user_id FROM needy)
    AND NOT EXISTS (SELECT 1 FROM pref_nb p WHERE p.user_id = h.user_id AND p.neighbor_id = h.neighbor_id)),
ai AS (SELECT DISTINCT interaction_id, user_id, entity_id AS destination_id, interaction_type
           FROM user_interactions WHERE entity_type = 'destination'),
ar AS (SELECT review_id, user_id, entity_id AS destination_id, rating FROM reviews WHERE entity_type = 'destination'),
ab AS (SELECT DISTINCT b.user_id, h.destination_id, b.booking_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
      JOIN hotels h USING (hotel_id)
      UNION
      SELECT DISTINCT b.user_id, t.destination_id, b.booking_id FROM tour_bookings tb JOIN bookings b USING (booking_id)
      JOIN tours t USING (tour_id)),
ak AS (SELECT user_id, destination_id FROM ai UNION SELECT user_id, destination_id FROM ar
      UNION SELECT user_id, destination_id FROM ab),
acombos AS (
  SELECT k.user_id, k.destination_id, i.interaction_type, r.rating, b.booking_id
  FROM ak k JOIN destinations d USING (destination_id)
  LEFT JOIN ai i ON i.user_id = k.user_id AND i.destination_id = k.destination_id
  LEFT JOIN ar r ON r.user_id = k.user_id AND r.destination_id = k.destination_id
  LEFT JOIN ab b ON b.user_id = k.user_id AND b.destination_id = k.destination_id),
affinity AS (SELECT user_id, destination_id,
  sum(coalesce(rating, 0) + CASE WHEN interaction_type = 'like' THEN 1 ELSE 0 END
      + CASE WHEN booking_id IS NOT NULL THEN 1 ELSE 0 END)::DOUBLE AS affinity_additive,
  sum(0.2 * coalesce(rating, 0) + 0.3 * CASE WHEN interaction_type = 'like' THEN 1 ELSE 0 END
      + 0.5 * CASE WHEN booking_id IS NOT NULL THEN 1 ELSE 0 END)::DOUBLE AS affinity_weighted
FROM acombos
WHERE interaction_type IN ('like', 'visit') OR rating >= 4 OR booking_id IS NOT NULL
GROUP BY user_id, destination_id),
collab_raw AS (SELECT m.user_id, a.destination_id, sum(m.similarity * a.affinity_additive) AS raw
  FROM merged m JOIN affinity a ON a.user_id = m.neighbor_id GROUP BY 1, 2),
users_d AS (SELECT DISTINCT user_id FROM users),
cand AS (SELECT u.user_id, d.destination_id, d.climate_type, d.country, d.region FROM users_d u CROSS JOIN destinations d
  WHERE NOT EXISTS (SELECT 1 FROM visit_any v WHERE v.user_id = u.user_id AND v.destination_id = d.destination_id)),
collab AS (SELECT c.user_id, c.destination_id, coalesce(r.raw, 0) AS raw FROM cand c
  LEFT JOIN collab_raw r ON r.user_id = c.user_id AND r.destination_id = c.destination_id),
collab_scores AS (SELECT user_id, destination_id, round(CASE WHEN max(raw) OVER (PARTITION BY user_id) > 0
  THEN raw / max(raw) OVER (PARTITION BY user_id) ELSE raw END, 6) AS score FROM collab)
SELECT * FROM collab_scores

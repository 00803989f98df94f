-- Likeness of each unvisited destination to the places a user liked.
WITH visit_any AS (
  SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
  JOIN hotels h USING (hotel_id) WHERE h.destination_id IN (SELECT destination_id FROM destinations)
  UNION SELECT DISTINCT b.user_id, t.destination_id FROM tour_bookings tb JOIN bookings b USING (booking_id)
  JOIN tours t USING (tour_id) WHERE t.destination_id IN (SELECT destination_id FROM destinations)),
users_d AS (SELECT DISTINCT user_id FROM users),
cand AS (SELECT u.user_id, d.destination_id, d.climate_type, d.country, d.region FROM users_d u CROSS JOIN destinations d
  WHERE NOT EXISTS (SELECT 1 FROM visit_any v WHERE v.user_id = u.user_id AND v.destination_id = d.destination_id)),
fb AS (
  SELECT v.user_id, v.destination_id, coalesce(r.rating, 0) AS rating, CASE WHEN l.interaction_id IS NULL THEN 0 ELSE 1 END AS liked
  FROM visit_any v
  LEFT JOIN (SELECT user_id, entity_id AS destination_id, rating FROM reviews WHERE entity_type = 'destination') r
    ON r.user_id = v.user_id AND r.destination_id = v.destination_id
  LEFT JOIN (SELECT DISTINCT interaction_id, user_id, entity_id AS destination_id FROM user_interactions
             WHERE entity_type = 'destination' AND interaction_type = 'like') l
    ON l.user_id = v.user_id AND l.destination_id = v.destination_id),
liked AS (SELECT f.user_id, d.climate_type, d.country, d.region,
    CASE WHEN f.liked = 1 THEN greatest(CASE WHEN f.rating > 0 THEN f.rating / 5 ELSE 0.6 END, 0.6)
         ELSE CASE WHEN f.rating > 0 THEN f.rating / 5 ELSE 0.6 END END AS w
  FROM fb f JOIN destinations d USING (destination_id) WHERE f.rating >= 4 OR f.liked = 1),
item_raw AS (SELECT c.user_id, c.destination_id,
    coalesce(sum(l.w * (CASE WHEN l.climate_type = c.climate_type THEN 0.5 ELSE 0 END
                     + CASE WHEN l.country = c.country THEN 0.3 ELSE 0 END
                     + CASE WHEN l.region = c.region THEN 0.2 ELSE 0 END)), 0) AS raw
  FROM cand c LEFT JOIN liked l ON l.user_id = c.user_id GROUP BY 1, 2),
item_scores AS (SELECT user_id, destination_id, round(CASE WHEN max(raw) OVER (PARTITION BY user_id) > 0
  THEN raw / max(raw) OVER (PARTITION BY user_id) ELSE raw END, 6) AS score FROM item_raw)
SELECT * FROM item_scores

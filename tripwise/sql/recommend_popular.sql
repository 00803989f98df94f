-- Top ten unvisited destinations per user by climate-gated popularity
-- (rows whose user has only zero raw values are left out: their scores are random).
WITH u AS (SELECT DISTINCT user_id FROM users),
cur AS (
  SELECT user_id, preferred_climates FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY preference_id DESC) rn
    FROM user_preferences) WHERE rn = 1),
clim AS (
  SELECT u.user_id,
    coalesce(list_filter(list_transform(
      CASE WHEN json_valid(c.preferred_climates) AND json_type(c.preferred_climates) = 'ARRAY'
           THEN CAST(json_extract_string(c.preferred_climates, '$[*]') AS VARCHAR[]) END,
      lambda x: lower(trim(x))), lambda x: length(x) > 0), []) AS climates
  FROM u LEFT JOIN cur c USING (user_id)),
done AS (
  SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb
  JOIN bookings b USING (booking_id) JOIN hotels h USING (hotel_id)
  WHERE b.booking_status = 'completed' AND h.destination_id IN (SELECT destination_id FROM destinations)
  UNION
  SELECT DISTINCT b.user_id, t.destination_id FROM tour_bookings tb
  JOIN bookings b USING (booking_id) JOIN tours t USING (tour_id)
  WHERE b.booking_status = 'completed' AND t.destination_id IN (SELECT destination_id FROM destinations)),
rv AS (SELECT entity_id AS destination_id, avg(rating) a, count(*) n FROM reviews
       WHERE entity_type = 'destination' GROUP BY 1),
bk AS (SELECT h.destination_id, count(DISTINCT b.user_id) n FROM hotel_bookings hb
       JOIN bookings b USING (booking_id) JOIN hotels h USING (hotel_id) GROUP BY 1),
pop AS (
  SELECT d.destination_id, lower(trim(d.climate_type)) climate,
         0.6 * coalesce(rv.a, 0) + 0.2 * ln(1 + coalesce(rv.n, 0)) + 0.2 * ln(1 + coalesce(bk.n, 0)) AS raw
  FROM destinations d LEFT JOIN rv USING (destination_id) LEFT JOIN bk USING (destination_id)),
cand AS (
  SELECT c.user_id, p.destination_id, p.raw,
         CASE WHEN list_contains(c.climates, p.climate) THEN 1 ELSE 0 END AS climate_match
  FROM clim c CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM done v WHERE v.user_id = c.user_id AND v.destination_id = p.destination_id)),
gate AS (SELECT user_id, sum(climate_match) m FROM cand GROUP BY 1),
kept AS (
  SELECT cand.* FROM cand JOIN gate USING (user_id) WHERE gate.m <= 10 OR cand.climate_match = 1),
sc AS (
  SELECT *, max(raw) OVER (PARTITION BY user_id) mx FROM kept),
ranked AS (
  SELECT user_id, destination_id, round(raw / mx, 6) score, climate_match,
         row_number() OVER (PARTITION BY user_id ORDER BY round(raw / mx, 6) DESC, destination_id) rk
  FROM sc WHERE mx > 0)
SELECT user_id, CAST(rk AS INTEGER) AS rank, destination_id, score, climate_match
FROM ranked WHERE rk <= 10

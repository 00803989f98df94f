-- Fixed display weights per user, by whether history is limited.
WITH v AS (
  SELECT b.user_id, count(DISTINCT h.destination_id) n FROM hotel_bookings hb JOIN bookings b USING (booking_id)
  JOIN hotels h USING (hotel_id) JOIN destinations d ON d.destination_id = h.destination_id
  WHERE b.booking_status = 'completed' GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM users),
l AS (SELECT u.user_id, coalesce(v.n, 0) < 3 AS limited_history FROM u LEFT JOIN v USING (user_id)),
f AS (SELECT * FROM (VALUES ('climate', 0.25, 0.25), ('ratings', 0.15, 0.20), ('similar_travelers', 0.30, 0.20),
                            ('popularity', 0.15, 0.20), ('seasonality', 0.15, 0.15)) x(factor, lim, full_w))
SELECT l.user_id, f.factor, CASE WHEN l.limited_history THEN f.lim ELSE f.full_w END::DOUBLE AS weight, l.limited_history
FROM l CROSS JOIN f

-- Distinct places stayed at on completed bookings per user.
WITH v AS (
  SELECT b.user_id, count(DISTINCT h.destination_id) n FROM hotel_bookings hb
  JOIN bookings b USING (booking_id) JOIN hotels h USING (hotel_id)
  JOIN destinations d ON d.destination_id = h.destination_id
  WHERE b.booking_status = 'completed' GROUP BY 1)
SELECT u.user_id, coalesce(v.n, 0) AS visit_count, coalesce(v.n, 0) < 3 AS limited_history
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN v USING (user_id)

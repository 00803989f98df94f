-- Destinations reached by bookings under the four meanings of visited.
WITH s AS (SELECT b.user_id, h.destination_id, b.booking_status FROM hotel_bookings hb
           JOIN bookings b USING (booking_id) JOIN hotels h USING (hotel_id)
           WHERE h.destination_id IN (SELECT destination_id FROM destinations)),
t AS (SELECT b.user_id, t.destination_id, b.booking_status FROM tour_bookings tb
      JOIN bookings b USING (booking_id) JOIN tours t USING (tour_id)
      WHERE t.destination_id IN (SELECT destination_id FROM destinations))
SELECT DISTINCT 'completed' AS meaning, user_id, destination_id FROM
  (SELECT * FROM s UNION ALL SELECT * FROM t) WHERE booking_status = 'completed'
UNION ALL SELECT DISTINCT 'any', user_id, destination_id FROM (SELECT * FROM s UNION ALL SELECT * FROM t)
UNION ALL SELECT DISTINCT 'hotel_any', user_id, destination_id FROM s
UNION ALL SELECT DISTINCT 'hotel_completed', user_id, destination_id FROM s WHERE booking_status = 'completed'

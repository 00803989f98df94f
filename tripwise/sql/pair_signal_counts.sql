-- Positive signals per user and destination, booking-history repeats included.
WITH h AS (
  SELECT b.user_id, ht.destination_id AS hd, t.destination_id AS td
  FROM bookings b
  LEFT JOIN hotel_bookings s ON s.booking_id = b.booking_id LEFT JOIN hotels ht ON ht.hotel_id = s.hotel_id
  LEFT JOIN tour_bookings l ON l.booking_id = b.booking_id LEFT JOIN tours t ON t.tour_id = l.tour_id
  WHERE b.booking_status = 'completed'),
sig AS (
  SELECT user_id, hd AS destination_id FROM h WHERE hd IS NOT NULL
  UNION ALL SELECT user_id, td FROM h WHERE td IS NOT NULL
  UNION ALL SELECT r.user_id, CASE WHEN r.entity_type = 'hotel' THEN ht.destination_id
                                   WHEN r.entity_type = 'tour' THEN t.destination_id END
    FROM reviews r LEFT JOIN hotels ht ON ht.hotel_id = r.entity_id LEFT JOIN tours t ON t.tour_id = r.entity_id
    WHERE r.rating >= 4 AND r.entity_type IN ('hotel', 'tour')
  UNION ALL SELECT user_id, entity_id FROM (SELECT DISTINCT interaction_id, user_id, entity_id FROM user_interactions
    WHERE entity_type = 'destination' AND interaction_type IN ('view', 'save')))
SELECT user_id, destination_id, count(*) AS visit_count FROM sig WHERE destination_id IS NOT NULL GROUP BY 1, 2

WITH booked AS (
  SELECT booking_id, 'hotel' AS entity_type, hotel_id AS entity_id FROM hotel_bookings
  UNION SELECT booking_id, 'tour', tour_id FROM tour_bookings
  UNION SELECT booking_id, 'destination', destination_id FROM hotel_bookings JOIN hotels USING (hotel_id)
  UNION SELECT booking_id, 'destination', destination_id FROM tour_bookings JOIN tours USING (tour_id)),
touches AS (
  SELECT DISTINCT b.booking_id, b.booking_date, i.interaction_id, i.interaction_type, i.entity_type, i.timestamp
  FROM bookings b JOIN booked e USING (booking_id)
  JOIN user_interactions i ON i.user_id = b.user_id AND i.entity_type = e.entity_type AND i.entity_id = e.entity_id
   AND i.timestamp >= b.booking_date - INTERVAL 30 DAY AND i.timestamp < b.booking_date),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY booking_id) AS touches,
         row_number() OVER (PARTITION BY booking_id ORDER BY timestamp DESC, interaction_id DESC) AS latest
  FROM touches)
SELECT b.booking_id, coalesce(r.touches, 0) AS touches, r.interaction_id, r.interaction_type, r.entity_type,
       date_diff('day', r.timestamp::date, b.booking_date) AS days_before
FROM bookings b LEFT JOIN ranked r ON r.booking_id = b.booking_id AND r.latest = 1

-- Non-NULL references without a parent row.
SELECT DISTINCT * FROM (
  SELECT 'user_preferences' AS table_name, 'user_id' AS column_name, preference_id AS row_key, user_id AS missing_value
  FROM user_preferences WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'user_id', booking_id, user_id FROM bookings
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'reviews', 'user_id', review_id, user_id FROM reviews
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'user_interactions', 'user_id', interaction_id, user_id FROM user_interactions
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'hotels', 'destination_id', hotel_id, destination_id FROM hotels
  WHERE destination_id IS NOT NULL AND destination_id NOT IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL)
  UNION ALL SELECT 'tours', 'destination_id', tour_id, destination_id FROM tours
  WHERE destination_id IS NOT NULL AND destination_id NOT IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL)
  UNION ALL SELECT 'hotel_bookings', 'booking_id', hotel_booking_id, booking_id FROM hotel_bookings
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
  UNION ALL SELECT 'tour_bookings', 'booking_id', tour_booking_id, booking_id FROM tour_bookings
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
  UNION ALL SELECT 'hotel_bookings', 'hotel_id', hotel_booking_id, hotel_id FROM hotel_bookings
  WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotels WHERE hotel_id IS NOT NULL)
  UNION ALL SELECT 'tour_bookings', 'tour_id', tour_booking_id, tour_id FROM tour_bookings
  WHERE tour_id IS NOT NULL AND tour_id NOT IN (SELECT tour_id FROM tours WHERE tour_id IS NOT NULL)
  UNION ALL SELECT t.table_name, 'entity_id', t.row_key, t.entity_id FROM (
    SELECT 'reviews' AS table_name, review_id AS row_key, entity_type, entity_id FROM reviews
    UNION ALL SELECT 'user_interactions', interaction_id, entity_type, entity_id FROM user_interactions) t
  WHERE t.entity_id IS NOT NULL AND NOT (
    (t.entity_type = 'hotel' AND t.entity_id IN (SELECT hotel_id FROM hotels WHERE hotel_id IS NOT NULL))
    OR (t.entity_type = 'tour' AND t.entity_id IN (SELECT tour_id FROM tours WHERE tour_id IS NOT NULL))
    OR (t.entity_type = 'destination' AND t.entity_id IN (SELECT destination_id FROM destinations WHERE destination_id IS NOT NULL)))
    OR (t.entity_id IS NOT NULL AND t.entity_type IS NULL))

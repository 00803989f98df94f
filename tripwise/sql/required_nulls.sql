-- Rows holding NULL in a column the strict schema requires.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, c AS column_name, user_id AS row_key FROM (
    SELECT user_id, unnest([CASE WHEN first_name IS NULL THEN 'first_name' END, CASE WHEN last_name IS NULL THEN 'last_name' END,
      CASE WHEN email IS NULL THEN 'email' END, CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END,
      CASE WHEN signup_date IS NULL THEN 'signup_date' END]) c FROM users) WHERE c IS NOT NULL
  UNION ALL SELECT 'user_preferences', 'user_id', preference_id FROM user_preferences WHERE user_id IS NULL
  UNION ALL SELECT 'destinations', c, destination_id FROM (
    SELECT destination_id, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN country IS NULL THEN 'country' END,
      CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END]) c FROM destinations)
    WHERE c IS NOT NULL
  UNION ALL SELECT 'hotels', c, hotel_id FROM (
    SELECT hotel_id, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN destination_id IS NULL THEN 'destination_id' END,
      CASE WHEN star_rating IS NULL THEN 'star_rating' END, CASE WHEN price_category IS NULL THEN 'price_category' END,
      CASE WHEN has_pool IS NULL THEN 'has_pool' END, CASE WHEN has_spa IS NULL THEN 'has_spa' END,
      CASE WHEN has_restaurant IS NULL THEN 'has_restaurant' END,
      CASE WHEN rooms_available IS NULL THEN 'rooms_available' END]) c FROM hotels) WHERE c IS NOT NULL
  UNION ALL SELECT 'tours', c, tour_id FROM (
    SELECT tour_id, unnest([CASE WHEN name IS NULL THEN 'name' END, CASE WHEN destination_id IS NULL THEN 'destination_id' END,
      CASE WHEN duration_hours IS NULL THEN 'duration_hours' END, CASE WHEN price IS NULL THEN 'price' END]) c FROM tours)
    WHERE c IS NOT NULL
  UNION ALL SELECT 'bookings', c, booking_id FROM (
    SELECT booking_id, unnest([CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN booking_date IS NULL THEN 'booking_date' END,
      CASE WHEN total_cost IS NULL THEN 'total_cost' END, CASE WHEN payment_status IS NULL THEN 'payment_status' END,
      CASE WHEN booking_status IS NULL THEN 'booking_status' END]) c FROM bookings) WHERE c IS NOT NULL
  UNION ALL SELECT 'hotel_bookings', c, hotel_booking_id FROM (
    SELECT hotel_booking_id, unnest([CASE WHEN hotel_booking_id IS NULL THEN 'hotel_booking_id' END, CASE WHEN booking_id IS NULL THEN 'booking_id' END, CASE WHEN hotel_id IS NULL THEN 'hotel_id' END,
      CASE WHEN check_in_date IS NULL THEN 'check_in_date' END, CASE WHEN check_out_date IS NULL THEN 'check_out_date' END,
      CASE WHEN room_type IS NULL THEN 'room_type' END, CASE WHEN number_of_guests IS NULL THEN 'number_of_guests' END,
      CASE WHEN rate_per_night IS NULL THEN 'rate_per_night' END]) c FROM hotel_bookings) WHERE c IS NOT NULL
  UNION ALL SELECT 'tour_bookings', c, tour_booking_id FROM (
    SELECT tour_booking_id, unnest([CASE WHEN tour_booking_id IS NULL THEN 'tour_booking_id' END, CASE WHEN booking_id IS NULL THEN 'booking_id' END, CASE WHEN tour_id IS NULL THEN 'tour_id' END,
      CASE WHEN tour_date IS NULL THEN 'tour_date' END,
      CASE WHEN number_of_participants IS NULL THEN 'number_of_participants' END]) c FROM tour_bookings) WHERE c IS NOT NULL
  UNION ALL SELECT 'reviews', c, review_id FROM (
    SELECT review_id, unnest([CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN entity_type IS NULL THEN 'entity_type' END,
      CASE WHEN entity_id IS NULL THEN 'entity_id' END, CASE WHEN rating IS NULL THEN 'rating' END,
      CASE WHEN review_date IS NULL THEN 'review_date' END]) c FROM reviews) WHERE c IS NOT NULL
  UNION ALL SELECT 'user_interactions', c, interaction_id FROM (
    SELECT interaction_id, unnest([CASE WHEN user_id IS NULL THEN 'user_id' END,
      CASE WHEN interaction_type IS NULL THEN 'interaction_type' END, CASE WHEN entity_type IS NULL THEN 'entity_type' END,
      CASE WHEN entity_id IS NULL THEN 'entity_id' END, CASE WHEN timestamp IS NULL THEN 'timestamp' END]) c
    FROM user_interactions) WHERE c IS NOT NULL)

-- Text values longer than the strict schema allows, in characters.
SELECT DISTINCT * FROM (
SELECT 'users' AS table_name, 'first_name' AS column_name, user_id AS row_key, CAST(length(first_name) AS INTEGER) AS length, 50 AS max_length FROM users WHERE length(first_name) > 50
UNION ALL
SELECT 'users' AS table_name, 'last_name' AS column_name, user_id AS row_key, CAST(length(last_name) AS INTEGER) AS length, 50 AS max_length FROM users WHERE length(last_name) > 50
UNION ALL
SELECT 'users' AS table_name, 'email' AS column_name, user_id AS row_key, CAST(length(email) AS INTEGER) AS length, 100 AS max_length FROM users WHERE length(email) > 100
UNION ALL
SELECT 'users' AS table_name, 'preferred_language' AS column_name, user_id AS row_key, CAST(length(preferred_language) AS INTEGER) AS length, 30 AS max_length FROM users WHERE length(preferred_language) > 30
UNION ALL
SELECT 'users' AS table_name, 'country_of_residence' AS column_name, user_id AS row_key, CAST(length(country_of_residence) AS INTEGER) AS length, 50 AS max_length FROM users WHERE length(country_of_residence) > 50
UNION ALL
SELECT 'users' AS table_name, 'loyalty_tier' AS column_name, user_id AS row_key, CAST(length(loyalty_tier) AS INTEGER) AS length, 20 AS max_length FROM users WHERE length(loyalty_tier) > 20
UNION ALL
SELECT 'destinations' AS table_name, 'name' AS column_name, destination_id AS row_key, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM destinations WHERE length(name) > 100
UNION ALL
SELECT 'destinations' AS table_name, 'country' AS column_name, destination_id AS row_key, CAST(length(country) AS INTEGER) AS length, 50 AS max_length FROM destinations WHERE length(country) > 50
UNION ALL
SELECT 'destinations' AS table_name, 'region' AS column_name, destination_id AS row_key, CAST(length(region) AS INTEGER) AS length, 50 AS max_length FROM destinations WHERE length(region) > 50
UNION ALL
SELECT 'destinations' AS table_name, 'climate_type' AS column_name, destination_id AS row_key, CAST(length(climate_type) AS INTEGER) AS length, 30 AS max_length FROM destinations WHERE length(climate_type) > 30
UNION ALL
SELECT 'destinations' AS table_name, 'best_season_to_visit' AS column_name, destination_id AS row_key, CAST(length(best_season_to_visit) AS INTEGER) AS length, 30 AS max_length FROM destinations WHERE length(best_season_to_visit) > 30
UNION ALL
SELECT 'destinations' AS table_name, 'image_url' AS column_name, destination_id AS row_key, CAST(length(image_url) AS INTEGER) AS length, 255 AS max_length FROM destinations WHERE length(image_url) > 255
UNION ALL
SELECT 'hotels' AS table_name, 'name' AS column_name, hotel_id AS row_key, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM hotels WHERE length(name) > 100
UNION ALL
SELECT 'hotels' AS table_name, 'price_category' AS column_name, hotel_id AS row_key, CAST(length(price_category) AS INTEGER) AS length, 20 AS max_length FROM hotels WHERE length(price_category) > 20
UNION ALL
SELECT 'hotels' AS table_name, 'address' AS column_name, hotel_id AS row_key, CAST(length(address) AS INTEGER) AS length, 200 AS max_length FROM hotels WHERE length(address) > 200
UNION ALL
SELECT 'tours' AS table_name, 'name' AS column_name, tour_id AS row_key, CAST(length(name) AS INTEGER) AS length, 100 AS max_length FROM tours WHERE length(name) > 100
UNION ALL
SELECT 'tours' AS table_name, 'category' AS column_name, tour_id AS row_key, CAST(length(category) AS INTEGER) AS length, 30 AS max_length FROM tours WHERE length(category) > 30
UNION ALL
SELECT 'tours' AS table_name, 'difficulty_level' AS column_name, tour_id AS row_key, CAST(length(difficulty_level) AS INTEGER) AS length, 20 AS max_length FROM tours WHERE length(difficulty_level) > 20
UNION ALL
SELECT 'bookings' AS table_name, 'payment_status' AS column_name, booking_id AS row_key, CAST(length(payment_status) AS INTEGER) AS length, 20 AS max_length FROM bookings WHERE length(payment_status) > 20
UNION ALL
SELECT 'bookings' AS table_name, 'booking_status' AS column_name, booking_id AS row_key, CAST(length(booking_status) AS INTEGER) AS length, 20 AS max_length FROM bookings WHERE length(booking_status) > 20
UNION ALL
SELECT 'bookings' AS table_name, 'booking_channel' AS column_name, booking_id AS row_key, CAST(length(booking_channel) AS INTEGER) AS length, 20 AS max_length FROM bookings WHERE length(booking_channel) > 20
UNION ALL
SELECT 'hotel_bookings' AS table_name, 'room_type' AS column_name, hotel_booking_id AS row_key, CAST(length(room_type) AS INTEGER) AS length, 30 AS max_length FROM hotel_bookings WHERE length(room_type) > 30
UNION ALL
SELECT 'user_preferences' AS table_name, 'preferred_budget_category' AS column_name, preference_id AS row_key, CAST(length(preferred_budget_category) AS INTEGER) AS length, 20 AS max_length FROM user_preferences WHERE length(preferred_budget_category) > 20
UNION ALL
SELECT 'user_preferences' AS table_name, 'travel_style' AS column_name, preference_id AS row_key, CAST(length(travel_style) AS INTEGER) AS length, 30 AS max_length FROM user_preferences WHERE length(travel_style) > 30
UNION ALL
SELECT 'reviews' AS table_name, 'entity_type' AS column_name, review_id AS row_key, CAST(length(entity_type) AS INTEGER) AS length, 30 AS max_length FROM reviews WHERE length(entity_type) > 30
UNION ALL
SELECT 'user_interactions' AS table_name, 'interaction_type' AS column_name, interaction_id AS row_key, CAST(length(interaction_type) AS INTEGER) AS length, 30 AS max_length FROM user_interactions WHERE length(interaction_type) > 30
UNION ALL
SELECT 'user_interactions' AS table_name, 'entity_type' AS column_name, interaction_id AS row_key, CAST(length(entity_type) AS INTEGER) AS length, 30 AS max_length FROM user_interactions WHERE length(entity_type) > 30
UNION ALL
SELECT 'user_interactions' AS table_name, 'session_id' AS column_name, interaction_id AS row_key, CAST(length(session_id) AS INTEGER) AS length, 100 AS max_length FROM user_interactions WHERE length(session_id) > 100)

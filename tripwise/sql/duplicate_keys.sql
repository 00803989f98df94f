-- Key values held by two or more rows of each table, with how many different rows hold them.
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM users r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'user_preferences' AS table_name, CAST(preference_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM user_preferences r WHERE preference_id IS NOT NULL GROUP BY preference_id HAVING count(*) > 1
UNION ALL
SELECT 'destinations' AS table_name, CAST(destination_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM destinations r WHERE destination_id IS NOT NULL GROUP BY destination_id HAVING count(*) > 1
UNION ALL
SELECT 'hotels' AS table_name, CAST(hotel_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM hotels r WHERE hotel_id IS NOT NULL GROUP BY hotel_id HAVING count(*) > 1
UNION ALL
SELECT 'tours' AS table_name, CAST(tour_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM tours r WHERE tour_id IS NOT NULL GROUP BY tour_id HAVING count(*) > 1
UNION ALL
SELECT 'bookings' AS table_name, CAST(booking_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM bookings r WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL
SELECT 'hotel_bookings' AS table_name, CAST(hotel_booking_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM hotel_bookings r WHERE hotel_booking_id IS NOT NULL GROUP BY hotel_booking_id HAVING count(*) > 1
UNION ALL
SELECT 'tour_bookings' AS table_name, CAST(tour_booking_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM tour_bookings r WHERE tour_booking_id IS NOT NULL GROUP BY tour_booking_id HAVING count(*) > 1
UNION ALL
SELECT 'reviews' AS table_name, CAST(review_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM reviews r WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'user_interactions' AS table_name, CAST(interaction_id AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM user_interactions r WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1
UNION ALL
SELECT 'places' AS table_name, CAST(xid AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM places r WHERE xid IS NOT NULL GROUP BY xid HAVING count(*) > 1
UNION ALL
SELECT 'place_details' AS table_name, CAST(xid AS VARCHAR) AS key_value, count(*) AS row_count,
  count(DISTINCT r) AS distinct_rows
FROM place_details r WHERE xid IS NOT NULL GROUP BY xid HAVING count(*) > 1

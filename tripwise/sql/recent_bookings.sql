-- Each user's five latest rows of completed booking history.
WITH h AS (
  SELECT b.user_id, b.booking_id, b.booking_date, s.hotel_booking_id, ht.name AS hotel_name, s.check_in_date,
    s.room_type, s.number_of_guests, l.tour_booking_id, t.name AS tour_name, l.tour_date, l.number_of_participants
  FROM bookings b
  LEFT JOIN hotel_bookings s ON s.booking_id = b.booking_id LEFT JOIN hotels ht ON ht.hotel_id = s.hotel_id
  LEFT JOIN tour_bookings l ON l.booking_id = b.booking_id LEFT JOIN tours t ON t.tour_id = l.tour_id
  WHERE b.booking_status = 'completed'),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY booking_date DESC, booking_id DESC,
        hotel_booking_id ASC NULLS FIRST, tour_booking_id ASC NULLS FIRST) rk FROM h)
SELECT user_id, CAST(rk AS INTEGER) AS rank, booking_id, booking_date, hotel_booking_id, hotel_name, check_in_date,
  room_type, number_of_guests, tour_booking_id, tour_name, tour_date, number_of_participants
FROM r WHERE rk <= 5

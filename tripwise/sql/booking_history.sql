-- Completed bookings with every stay and every tour line.
SELECT b.user_id, b.booking_id, b.booking_date, b.total_cost, s.hotel_booking_id, s.hotel_id, h.name AS hotel_name,
  s.check_in_date, s.check_out_date, s.room_type, s.number_of_guests, l.tour_booking_id, l.tour_id,
  t.name AS tour_name, l.tour_date, l.number_of_participants
FROM bookings b
LEFT JOIN hotel_bookings s ON s.booking_id = b.booking_id LEFT JOIN hotels h ON h.hotel_id = s.hotel_id
LEFT JOIN tour_bookings l ON l.booking_id = b.booking_id LEFT JOIN tours t ON t.tour_id = l.tour_id
WHERE b.booking_status = 'completed'

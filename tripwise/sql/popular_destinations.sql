-- Hotel stays per destination name and country, top ten.
SELECT d.name, d.country, count(*) AS visit_count
FROM hotel_bookings hb
JOIN hotels h ON hb.hotel_id = h.hotel_id
JOIN destinations d ON h.destination_id = d.destination_id
WHERE hb.booking_id IN (SELECT booking_id FROM bookings)
GROUP BY d.name, d.country
ORDER BY visit_count DESC, d.name, d.country
LIMIT 10

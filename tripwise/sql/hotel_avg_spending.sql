-- Mean whole-booking cost of the stays at each hotel name, top ten.
SELECT h.name, avg(CAST(b.total_cost AS DOUBLE)) AS avg_spending
FROM hotel_bookings hb JOIN bookings b USING (booking_id) JOIN hotels h USING (hotel_id)
GROUP BY h.name ORDER BY avg_spending DESC, h.name LIMIT 10

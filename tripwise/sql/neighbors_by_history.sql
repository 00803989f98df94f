-- Users ranked by shared completed-trip destinations, every pair compared.
WITH v AS (
  SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
  JOIN hotels h USING (hotel_id) JOIN destinations d ON d.destination_id = h.destination_id
  WHERE b.booking_status = 'completed'
  UNION
  SELECT DISTINCT b.user_id, t.destination_id FROM tour_bookings tb JOIN bookings b USING (booking_id)
  JOIN tours t USING (tour_id) JOIN destinations d ON d.destination_id = t.destination_id
  WHERE b.booking_status = 'completed'),
p AS (SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS shared_count
      FROM v a JOIN v b ON a.destination_id = b.destination_id AND a.user_id <> b.user_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, neighbor_id) rk FROM p)
SELECT user_id, neighbor_id, shared_count, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 10

WITH reached AS (
  SELECT booking_id, destination_id FROM hotel_bookings JOIN hotels USING (hotel_id)
  UNION ALL SELECT booking_id, destination_id FROM tour_bookings JOIN tours USING (tour_id)),
visits AS (
  SELECT DISTINCT b.user_id, r.destination_id FROM bookings b JOIN reached r USING (booking_id)
  JOIN destinations USING (destination_id) WHERE b.booking_status = 'completed'),
sizes AS (SELECT destination_id, count(*) AS n FROM visits GROUP BY ALL),
pairs AS (
  SELECT x.destination_id AS a, y.destination_id AS b, count(*) AS shared_users
  FROM visits x JOIN visits y ON x.user_id = y.user_id AND x.destination_id <> y.destination_id GROUP BY ALL),
scored AS (
  SELECT a, b, shared_users, round(shared_users::double / (p.n + q.n - shared_users), 6) AS similarity
  FROM pairs JOIN sizes p ON p.destination_id = a JOIN sizes q ON q.destination_id = b)
SELECT a AS destination_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, shared_users DESC, b) AS rank,
       b AS similar_id, similarity, shared_users
FROM scored QUALIFY rank <= 10

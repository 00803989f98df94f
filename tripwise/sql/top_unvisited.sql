-- The twenty best places without a stay by the user, in two orders.
WITH u AS (SELECT DISTINCT user_id FROM users),
st AS (SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
       JOIN hotels h USING (hotel_id)),
rv AS (SELECT entity_id destination_id, avg(rating) a FROM reviews WHERE entity_type = 'destination' GROUP BY 1),
bk AS (SELECT h.destination_id, count(DISTINCT b.user_id) n FROM hotel_bookings hb JOIN bookings b USING (booking_id)
       JOIN hotels h USING (hotel_id) GROUP BY 1),
pop AS (SELECT d.destination_id, rv.a AS avg_rating, coalesce(bk.n, 0) AS booking_count
        FROM destinations d LEFT JOIN rv USING (destination_id) LEFT JOIN bk USING (destination_id)),
c AS (SELECT u.user_id, p.* FROM u CROSS JOIN pop p
      WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.user_id = u.user_id AND st.destination_id = p.destination_id)),
r AS (SELECT 'rating' AS order_by, *, row_number() OVER (PARTITION BY user_id
        ORDER BY avg_rating DESC NULLS LAST, booking_count DESC, destination_id) rk FROM c
      UNION ALL
      SELECT 'bookers', *, row_number() OVER (PARTITION BY user_id
        ORDER BY booking_count DESC, avg_rating DESC NULLS LAST, destination_id) rk FROM c)
SELECT user_id, order_by, CAST(rk AS INTEGER) AS rank, destination_id, avg_rating, booking_count
FROM r WHERE rk <= 20

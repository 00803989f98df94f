-- Popularity top twenty from each user's best-rated unstayed places (users without any are left out).
WITH u AS (SELECT DISTINCT user_id FROM users),
st AS (SELECT DISTINCT b.user_id, h.destination_id FROM hotel_bookings hb JOIN bookings b USING (booking_id)
       JOIN hotels h USING (hotel_id)),
rv AS (SELECT entity_id destination_id, avg(rating) a FROM reviews WHERE entity_type = 'destination' GROUP BY 1),
bk AS (SELECT h.destination_id, count(DISTINCT b.user_id) n FROM hotel_bookings hb JOIN bookings b USING (booking_id)
       JOIN hotels h USING (hotel_id) GROUP BY 1),
pop AS (SELECT d.destination_id, rv.a AS avg_rating, coalesce(bk.n, 0) AS booking_count
        FROM destinations d LEFT JOIN rv USING (destination_id) LEFT JOIN bk USING (destination_id)),
c AS (SELECT u.user_id, p.*, row_number() OVER (PARTITION BY u.user_id
        ORDER BY p.avg_rating DESC NULLS LAST, p.booking_count DESC, p.destination_id) rk
      FROM u CROSS JOIN pop p
      WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.user_id = u.user_id AND st.destination_id = p.destination_id)),
t AS (SELECT * FROM c WHERE rk <= 20),
b AS (SELECT *, CASE WHEN max(booking_count) OVER (PARTITION BY user_id) > 0
                     THEN booking_count / max(booking_count) OVER (PARTITION BY user_id) ELSE booking_count END
                  + coalesce(avg_rating, 2.5) / 5 AS raw FROM t),
s AS (SELECT user_id, destination_id, round(CASE WHEN max(raw) OVER (PARTITION BY user_id) > 0
        THEN raw / max(raw) OVER (PARTITION BY user_id) ELSE raw END, 6) AS score FROM b)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, destination_id) AS INTEGER) AS rank,
  destination_id, score FROM s

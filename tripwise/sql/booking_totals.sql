-- Each booking's total recomputed from its stays and tour lines.
WITH s AS (SELECT booking_id, sum(rate_per_night * (check_out_date - check_in_date)) h
           FROM hotel_bookings GROUP BY 1),
     l AS (SELECT tb.booking_id, sum(t.price * tb.number_of_participants) x
           FROM tour_bookings tb JOIN tours t USING (tour_id) GROUP BY 1)
SELECT b.booking_id, CAST(round(coalesce(s.h, 0) + coalesce(l.x, 0), 2) AS DECIMAL(18,2)) AS lines_total,
       b.total_cost AS stored_total,
       CAST(b.total_cost - round(coalesce(s.h, 0) + coalesce(l.x, 0), 2) AS DECIMAL(18,2)) AS difference,
       CASE WHEN b.booking_status = 'canceled' THEN 'refunded' ELSE 'paid' END AS payment_status_derived
FROM bookings b LEFT JOIN s USING (booking_id) LEFT JOIN l USING (booking_id)

WITH nights AS (
  SELECT s.hotel_id, h.rooms_available, s.rate_per_night,
         unnest(generate_series(s.check_in_date::timestamp, s.check_out_date::timestamp - INTERVAL 1 DAY, INTERVAL 1 DAY))::date AS night
  FROM hotel_bookings s JOIN bookings b USING (booking_id) JOIN hotels h ON h.hotel_id = s.hotel_id
  WHERE b.booking_status <> 'canceled' AND s.check_out_date > s.check_in_date)
SELECT hotel_id, date_trunc('month', night)::date AS month, count(*) AS room_nights,
       sum(rate_per_night)::decimal(18,2) AS revenue,
       sum(rate_per_night)::double / count(*) AS average_rate,
       CASE WHEN any_value(rooms_available) > 0
            THEN count(*)::double / (any_value(rooms_available) * day(last_day(min(night)))) END AS occupancy
FROM nights GROUP BY hotel_id, date_trunc('month', night)

WITH calendar AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-31', INTERVAL 1 DAY))::date AS night),
taken AS (
  SELECT s.hotel_id, unnest(generate_series(s.check_in_date::timestamp, s.check_out_date::timestamp - INTERVAL 1 DAY, INTERVAL 1 DAY))::date AS night
  FROM hotel_bookings s JOIN bookings b USING (booking_id)
  WHERE b.booking_status <> 'canceled' AND s.check_out_date > s.check_in_date),
rooms AS (
  SELECT hotel_id, night, count(*) AS n FROM taken GROUP BY ALL),
free AS (
  SELECT h.hotel_id, c.night, h.rooms_available - coalesce(r.n, 0) AS free_rooms
  FROM hotels h CROSS JOIN calendar c LEFT JOIN rooms r ON r.hotel_id = h.hotel_id AND r.night = c.night),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY night)
          - row_number() OVER (PARTITION BY hotel_id, free_rooms ORDER BY night) AS run FROM free)
SELECT hotel_id, min(night) AS first_night, max(night) AS last_night, free_rooms
FROM runs GROUP BY hotel_id, free_rooms, run

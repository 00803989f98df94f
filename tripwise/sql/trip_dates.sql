-- Stay length, lead time and booking-age band per hotel stay.
SELECT hb.hotel_booking_id, hb.booking_id,
  CAST(hb.check_out_date - hb.check_in_date AS INTEGER) AS nights,
  strftime(hb.check_in_date, '%Y-%m-%d') AS check_in_text,
  CAST(hb.check_in_date - b.booking_date AS INTEGER) AS lead_days,
  CAST(DATE '2024-02-01' - b.booking_date AS INTEGER) AS booking_age_days,
  CASE WHEN b.booking_date IS NULL THEN NULL
       WHEN DATE '2024-02-01' - b.booking_date > 365 THEN 'over_365'
       WHEN DATE '2024-02-01' - b.booking_date > 180 THEN 'over_180'
       WHEN DATE '2024-02-01' - b.booking_date > 90 THEN 'over_90'
       WHEN DATE '2024-02-01' - b.booking_date > 30 THEN 'over_30' ELSE 'within_30' END AS age_band
FROM hotel_bookings hb LEFT JOIN bookings b USING (booking_id)

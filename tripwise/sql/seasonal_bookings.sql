-- Bookings per calendar month, years pooled.
SELECT CAST(month(booking_date) AS INTEGER) AS month, strftime(booking_date, '%b') AS month_name,
       count(*) AS booking_count
FROM bookings GROUP BY 1, 2

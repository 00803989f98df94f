-- Positive hotel and tour reviews resolved to their destination.
SELECT r.review_id, r.user_id, r.entity_type, r.entity_id, r.rating,
  CASE WHEN r.entity_type = 'hotel' THEN h.destination_id WHEN r.entity_type = 'tour' THEN t.destination_id END AS destination_id
FROM reviews r LEFT JOIN hotels h ON h.hotel_id = r.entity_id LEFT JOIN tours t ON t.tour_id = r.entity_id
WHERE r.rating >= 4

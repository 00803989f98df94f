-- Reviews rated four or more and distinct view/save interactions on destinations.
SELECT 'review' AS source, review_id AS source_id, user_id, entity_type, entity_id, rating FROM reviews WHERE rating >= 4
UNION ALL
SELECT DISTINCT 'interaction', interaction_id, user_id, entity_type, entity_id, CAST(NULL AS INTEGER)
FROM user_interactions WHERE entity_type = 'destination' AND interaction_type IN ('view', 'save')

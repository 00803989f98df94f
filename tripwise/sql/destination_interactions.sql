-- Distinct interactions on catalog destinations with destination details.
SELECT DISTINCT i.interaction_id, i.user_id, i.interaction_type, i.timestamp, d.destination_id, d.name, d.country,
  d.region, d.climate_type
FROM user_interactions i JOIN destinations d ON d.destination_id = i.entity_id
WHERE i.entity_type = 'destination'

-- Destinations and hotels that can be drawn on a map.
SELECT 'destination' AS entity_type, destination_id AS entity_id, name, latitude, longitude FROM destinations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
UNION ALL
SELECT 'hotel', hotel_id, name, latitude, longitude FROM hotels
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180

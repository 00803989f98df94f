-- Mean coordinates of the drawable destinations, (20, 0) when there is none.
WITH v AS (SELECT latitude, longitude FROM destinations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
             AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT coalesce(avg(latitude), 20.0) AS center_latitude, coalesce(avg(longitude), 0.0) AS center_longitude FROM v

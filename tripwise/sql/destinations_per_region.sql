-- Destinations per region, NULL region as its own group.
SELECT region, count(*) AS destination_count FROM destinations GROUP BY region

-- The fifteen countries with the most destinations.
SELECT country, count(*) AS destination_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
FROM destinations GROUP BY country ORDER BY destination_count DESC, country LIMIT 15

-- The twenty most frequent hotel names.
SELECT name, count(*) AS name_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS rank
FROM hotels GROUP BY name ORDER BY name_count DESC, name LIMIT 20

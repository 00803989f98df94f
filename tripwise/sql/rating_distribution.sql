-- Reviews per rating with each rating's share.
SELECT rating, count(*) AS review_count, count(*) / sum(count(*)) OVER () AS share
FROM reviews GROUP BY rating

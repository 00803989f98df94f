WITH searches AS (
  SELECT DISTINCT interaction_id, user_id, "timestamp"::date AS day,
         lower(CASE WHEN json_valid(interaction_details) THEN json_extract_string(interaction_details, '$.search_terms') END) AS text
  FROM user_interactions WHERE interaction_type = 'search'),
texts AS (SELECT DISTINCT text FROM searches WHERE text IS NOT NULL),
names AS (SELECT DISTINCT lower(trim(name)) AS name FROM destinations WHERE trim(name) <> ''),
places AS (
  SELECT text, name, length(name) AS size, unnest(range(1, length(text) - length(name) + 2)) AS start
  FROM texts JOIN names ON contains(text, name)),
hits AS (
  SELECT text, name, start, start + size AS stop FROM places
  WHERE substring(text, start, size) = name
    AND NOT regexp_matches(CASE WHEN start > 1 THEN substring(text, start - 1, 1) ELSE '' END, '[\p{L}\p{N}]')
    AND NOT regexp_matches(substring(text, start + size, 1), '[\p{L}\p{N}]')),
named AS (
  SELECT DISTINCT text, name FROM hits h
  WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.text = h.text AND o.start <= h.start AND o.stop >= h.stop
                    AND o.stop - o.start > h.stop - h.start)),
wanted AS (
  SELECT d.destination_id, s.user_id, count(*) AS n, min(s.day) AS since
  FROM searches s JOIN named USING (text) JOIN destinations d ON lower(trim(d.name)) = named.name GROUP BY ALL),
booked AS (
  SELECT h.destination_id, b.user_id, b.booking_date
  FROM bookings b JOIN hotel_bookings s USING (booking_id) JOIN hotels h USING (hotel_id) WHERE b.booking_status <> 'canceled'
  UNION ALL
  SELECT t.destination_id, b.user_id, b.booking_date
  FROM bookings b JOIN tour_bookings l USING (booking_id) JOIN tours t USING (tour_id) WHERE b.booking_status <> 'canceled'),
counts AS (
  SELECT w.destination_id, sum(w.n) AS searches, count(*) AS searchers,
         count(*) FILTER (EXISTS (SELECT 1 FROM booked k WHERE k.destination_id = w.destination_id AND k.user_id = w.user_id
                                  AND k.booking_date >= w.since)) AS bookers
  FROM wanted w GROUP BY w.destination_id)
SELECT d.destination_id, coalesce(c.searches, 0)::bigint AS searches, coalesce(c.searchers, 0) AS searchers,
       coalesce(c.bookers, 0) AS bookers, (SELECT count(*) FROM hotels h WHERE h.destination_id = d.destination_id) AS hotels
FROM destinations d LEFT JOIN counts c USING (destination_id)

-- Hotel and tour ids offered at each destination.
SELECT d.destination_id,
  coalesce((SELECT list_sort(list(h.hotel_id)) FROM hotels h WHERE h.destination_id = d.destination_id), []) AS hotel_ids,
  coalesce((SELECT list_sort(list(t.tour_id)) FROM tours t WHERE t.destination_id = d.destination_id), []) AS tour_ids
FROM destinations d

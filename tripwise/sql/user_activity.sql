-- Every distinct interaction numbered newest first within its user.
WITH i AS (SELECT DISTINCT * FROM user_interactions)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, interaction_id DESC) AS seq,
  interaction_id, timestamp, interaction_type, entity_type, entity_id, interaction_details
FROM i

-- Trip cost per destination and budget level.
WITH d AS (SELECT destination_id,
  CASE WHEN country IN ('USA', 'Canada', 'Japan', 'Australia', 'UK', 'France', 'Germany') THEN 'high'
       WHEN country IN ('Spain', 'Italy', 'Greece', 'Brazil', 'China', 'South Africa') THEN 'medium'
       ELSE 'low' END AS cost_level FROM destinations),
b AS (SELECT * FROM (VALUES ('luxury', 3000.0), ('moderate', 1500.0), ('budget', 800.0), ('other', 1000.0)) v(budget_level, base))
SELECT destination_id, budget_level, cost_level,
       base * CASE cost_level WHEN 'high' THEN 1.5 WHEN 'medium' THEN 1.2 ELSE 1.0 END AS trip_cost
FROM d CROSS JOIN b

-- Climate flags, continent flags, climate group and cost level per destination.
SELECT destination_id,
  CAST(coalesce(lower(trim(climate_type)) = 'tropical', false) AS INTEGER) AS is_tropical,
  CAST(coalesce(lower(trim(climate_type)) = 'temperate', false) AS INTEGER) AS is_temperate,
  CAST(coalesce(lower(trim(climate_type)) = 'cold', false) AS INTEGER) AS is_cold,
  CAST(coalesce(lower(trim(climate_type)) = 'desert', false) AS INTEGER) AS is_desert,
  CAST(coalesce(lower(trim(climate_type)) = 'mediterranean', false) AS INTEGER) AS is_mediterranean,
  CAST(coalesce(lower(trim(climate_type)) = 'continental', false) AS INTEGER) AS is_continental,
  CAST(country IN ('USA', 'Canada', 'Mexico') AS INTEGER) AS north_america,
  CAST(country IN ('France', 'Italy', 'Spain', 'Germany', 'UK', 'Greece') AS INTEGER) AS europe,
  CAST(country IN ('Japan', 'China', 'Thailand', 'Vietnam', 'Indonesia', 'India') AS INTEGER) AS asia,
  CAST(country IN ('Australia', 'New Zealand') AS INTEGER) AS oceania,
  CAST(country IN ('Brazil', 'Argentina', 'Peru', 'Chile') AS INTEGER) AS south_america,
  CAST(country IN ('South Africa', 'Egypt', 'Morocco', 'Kenya') AS INTEGER) AS africa,
  CASE lower(trim(climate_type)) WHEN 'desert' THEN 'hot' WHEN 'mediterranean' THEN 'temperate'
    WHEN 'continental' THEN 'cold' WHEN 'tropical' THEN 'tropical' WHEN 'temperate' THEN 'temperate'
    WHEN 'cold' THEN 'cold' ELSE 'varied' END AS climate_group,
  CASE WHEN country IN ('USA', 'Canada', 'Japan', 'Australia', 'UK', 'France', 'Germany') THEN 'high'
       WHEN country IN ('Spain', 'Italy', 'Greece', 'Brazil', 'China', 'South Africa') THEN 'medium'
       ELSE 'low' END AS cost_level
FROM destinations

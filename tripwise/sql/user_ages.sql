-- Ages on 2024-02-01 by year difference, completed years and days / 365.
WITH u AS (SELECT DISTINCT user_id, date_of_birth FROM users)
SELECT user_id, CAST(2024 - year(date_of_birth) AS INTEGER) AS age_year,
  CAST(2024 - year(date_of_birth)
       - CASE WHEN (2 < month(date_of_birth)) OR (2 = month(date_of_birth) AND 1 < day(date_of_birth)) THEN 1 ELSE 0 END
       AS INTEGER) AS age_exact,
  CAST(floor((DATE '2024-02-01' - date_of_birth) / 365) AS INTEGER) AS age_days365
FROM u

-- Distinct first and last names of users.
SELECT DISTINCT 'first' AS name_kind, first_name AS name_value FROM users
UNION SELECT DISTINCT 'last', last_name FROM users

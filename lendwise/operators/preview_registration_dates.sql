-- Registration dates of the ten smallest user ids.
SELECT user_id, registration_date FROM users ORDER BY user_id LIMIT 10

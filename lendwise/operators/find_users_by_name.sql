-- Accounts with the name of the first suspected duplicate, ignoring case.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY lower(first_name), lower(last_name), lower(email)
                                        ORDER BY user_id) AS rn FROM users),
pick AS (SELECT first_name, last_name FROM r WHERE rn > 1 AND first_name IS NOT NULL AND last_name IS NOT NULL
         ORDER BY user_id LIMIT 1)
SELECT u.* FROM users u, pick WHERE lower(u.first_name) = lower(pick.first_name) AND lower(u.last_name) = lower(pick.last_name)

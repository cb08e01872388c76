-- Accounts repeating an earlier account's names and email, ignoring case.
WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY lower(first_name), lower(last_name), lower(email)
                                             ORDER BY user_id) AS INTEGER) AS row_num FROM users)
SELECT * FROM r WHERE row_num > 1

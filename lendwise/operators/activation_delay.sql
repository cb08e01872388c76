-- First transaction day per user and days since registration.
SELECT u.user_id, u.registration_date, CAST(f.first_ts AS DATE) AS first_transaction_date,
       CAST(CAST(f.first_ts AS DATE) - u.registration_date AS BIGINT) AS days_until_first_tx
FROM users u LEFT JOIN (SELECT user_id, min(transaction_date) AS first_ts FROM account_transactions GROUP BY user_id) f
  ON f.user_id = u.user_id

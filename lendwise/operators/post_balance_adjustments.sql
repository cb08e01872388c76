-- Users with deposits added and withdrawals subtracted; a NULL amount makes the balance NULL.
WITH a AS (SELECT DISTINCT * FROM adjustments
           WHERE user_id IS NOT NULL AND lower(transaction_type) IN ('deposit', 'withdrawal')),
p AS (SELECT user_id, sum(CASE WHEN lower(transaction_type) = 'deposit' THEN amount ELSE -amount END) AS delta,
             max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS saw_null
      FROM a GROUP BY user_id)
SELECT u.user_id, u.first_name, u.last_name, u.email, u.phone, u.date_of_birth, u.address, u.registration_date,
       CAST(CASE WHEN p.user_id IS NULL THEN u.account_balance WHEN p.saw_null = 1 THEN NULL
                 ELSE u.account_balance + p.delta END AS DECIMAL(38,2)) AS account_balance
FROM users u LEFT JOIN p ON p.user_id = u.user_id

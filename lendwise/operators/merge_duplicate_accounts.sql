WITH m AS (
    SELECT *, CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL OR email = '' THEN user_id
                   ELSE min(user_id) OVER (PARTITION BY lower(first_name), lower(last_name), lower(email)) END AS keep
    FROM users
), owned AS (
    SELECT keep, count(*) FILTER (t = 'l') AS loans, count(*) FILTER (t = 't') AS transactions,
           count(*) FILTER (t = 's') AS tickets, count(*) FILTER (t = 'a') AS adjustments
    FROM m JOIN (SELECT user_id, 'l' AS t FROM loans UNION ALL SELECT user_id, 't' FROM account_transactions
                 UNION ALL SELECT user_id, 's' FROM support_tickets UNION ALL SELECT user_id, 'a' FROM adjustments) USING (user_id)
    GROUP BY keep
)
SELECT keep AS user_id, count(*) AS accounts, min(registration_date) AS registration_date, sum(account_balance) AS account_balance,
       coalesce(any_value(loans), 0) AS loans, coalesce(any_value(transactions), 0) AS transactions,
       coalesce(any_value(tickets), 0) AS tickets, coalesce(any_value(adjustments), 0) AS adjustments
FROM m LEFT JOIN owned USING (keep) GROUP BY keep

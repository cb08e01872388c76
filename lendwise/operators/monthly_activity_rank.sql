-- Users ranked by transactions in 2025-03, two months before 2025-05-01.
WITH c AS (SELECT user_id, count(*) AS transaction_count FROM (SELECT DISTINCT * FROM account_transactions)
           WHERE strftime(transaction_date, '%Y-%m') = '2025-03' GROUP BY user_id)
SELECT user_id, transaction_count, '2025-03' AS month, rank() OVER (ORDER BY transaction_count DESC) AS rank_users FROM c

-- Transactions per month from midnight twelve months before 2025-05-01, no upper bound.
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS total_transactions
FROM (SELECT DISTINCT * FROM account_transactions)
WHERE transaction_date >= CAST(DATE '2025-05-01' - INTERVAL 12 MONTH AS TIMESTAMP)
GROUP BY 1

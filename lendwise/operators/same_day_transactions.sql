-- User-days with at least two transactions.
SELECT user_id, strftime(transaction_date, '%Y-%m-%d') AS txn_date, count(*) AS txn_count
FROM (SELECT DISTINCT * FROM account_transactions) GROUP BY 1, 2 HAVING count(*) >= 2

-- Literal pairs of recent transactions and recent instalments of the same user.
WITH t AS (SELECT DISTINCT * FROM account_transactions), l AS (SELECT DISTINCT * FROM loans)
SELECT t.user_id, strftime(t.transaction_date, '%Y-%m-%d') AS transaction_day,
       strftime(r.repayment_date, '%Y-%m-%d') AS repayment_day
FROM t JOIN l ON l.user_id = t.user_id JOIN repayments r ON r.loan_id = l.loan_id
WHERE t.transaction_date >= CAST(DATE '2025-05-01' - INTERVAL 3 MONTH AS TIMESTAMP)
  AND r.repayment_date >= CAST(DATE '2025-05-01' - INTERVAL 3 MONTH AS DATE)

-- Users with a recent transaction and a recent instalment on one of their loans.
SELECT DISTINCT t.user_id
FROM account_transactions t JOIN loans l ON l.user_id = t.user_id JOIN repayments r ON r.loan_id = l.loan_id
WHERE t.transaction_date >= CAST(DATE '2025-05-01' - INTERVAL 3 MONTH AS TIMESTAMP)
  AND r.repayment_date >= CAST(DATE '2025-05-01' - INTERVAL 3 MONTH AS DATE)

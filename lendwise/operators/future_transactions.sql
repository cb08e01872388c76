-- Transactions stamped after 2025-05-01 00:00:00.
SELECT * FROM account_transactions WHERE transaction_date > TIMESTAMP '2025-05-01 00:00:00'

-- Transactions with amount zero or negative.
SELECT * FROM account_transactions WHERE amount <= 0

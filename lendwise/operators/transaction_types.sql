-- Distinct lower-cased transaction types.
SELECT DISTINCT lower(transaction_type) AS transaction_type FROM account_transactions

-- NULL count per column of account_transactions.
SELECT CAST(sum(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_transaction_id, CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_user_id, CAST(sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_amount, CAST(sum(CASE WHEN transaction_type IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_transaction_type, CAST(sum(CASE WHEN transaction_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_transaction_date
FROM account_transactions

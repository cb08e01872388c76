-- Transactions whose user is NULL or unknown.
SELECT t.* FROM account_transactions t
WHERE t.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id)

-- Loans whose borrower is NULL or unknown.
SELECT l.* FROM loans l WHERE l.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id)

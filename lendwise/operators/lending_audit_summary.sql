-- Failing rows or keys of each check at 2025-05-01 00:00:00.
WITH u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
SELECT 'account_transactions' AS table_name, 'total_rows' AS check_name, count(*) AS failing FROM account_transactions
UNION ALL SELECT 'account_transactions', 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM account_transactions
UNION ALL SELECT 'account_transactions', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM account_transactions
UNION ALL SELECT 'account_transactions', 'nonpositive_amount', count(*) FILTER (WHERE amount <= 0) FROM account_transactions
UNION ALL SELECT 'account_transactions', 'orphan_user', count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM u)) FROM account_transactions
UNION ALL SELECT 'account_transactions', 'repeated_id', count(*) FROM (SELECT transaction_id FROM account_transactions GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'account_transactions', 'future_dated', count(*) FILTER (WHERE transaction_date > TIMESTAMP '2025-05-01 00:00:00') FROM account_transactions
UNION ALL SELECT 'loans', 'total_rows', count(*) FROM loans
UNION ALL SELECT 'loans', 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM loans
UNION ALL SELECT 'loans', 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM loans
UNION ALL SELECT 'loans', 'nonpositive_amount', count(*) FILTER (WHERE amount <= 0) FROM loans
UNION ALL SELECT 'loans', 'orphan_user', count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM u)) FROM loans
UNION ALL SELECT 'loans', 'repeated_id', count(*) FROM (SELECT loan_id FROM loans GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'support_tickets', 'total_rows', count(*) FROM support_tickets
UNION ALL SELECT 'support_tickets', 'blank_issue', count(*) FILTER (WHERE issue IS NULL OR issue = '') FROM support_tickets
UNION ALL SELECT 'support_tickets', 'repeated_id', count(*) FROM (SELECT ticket_id FROM support_tickets GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'support_tickets', 'repeat_user', count(*) FROM (SELECT user_id FROM support_tickets GROUP BY 1 HAVING count(*) > 1)

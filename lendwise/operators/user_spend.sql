-- Sum and count of transactions per known user; name joined with two spaces.
WITH t AS (SELECT DISTINCT * FROM account_transactions)
SELECT u.user_id, u.first_name || '  ' || u.last_name AS full_name, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_spent,
       count(*) AS transaction_count
FROM t JOIN users u ON u.user_id = t.user_id GROUP BY u.user_id, u.first_name, u.last_name

-- Row count and non-NULL counts in transactions.
SELECT count(*) AS total_rows, count(user_id) AS user_id_not_null, count(amount) AS amount_not_null
FROM account_transactions

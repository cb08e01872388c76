-- Literal rollup labelled from NULL tests.
WITH t AS (SELECT user_id, lower(transaction_type) AS transaction_type, amount
           FROM (SELECT DISTINCT * FROM account_transactions))
SELECT user_id, transaction_type, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       CASE WHEN user_id IS NULL THEN 'Total' WHEN transaction_type IS NULL THEN 'User subtotal' ELSE 'Detailed' END
         AS group_level
FROM t GROUP BY ROLLUP (user_id, transaction_type)

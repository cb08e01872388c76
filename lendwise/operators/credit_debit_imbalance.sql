-- Credits, debits and their absolute gap per user.
WITH t AS (SELECT DISTINCT * FROM account_transactions),
s AS (SELECT user_id,
             CAST(COALESCE(sum(CASE WHEN lower(transaction_type) = 'credit' THEN amount END), 0) AS DECIMAL(38,2)) AS c,
             CAST(COALESCE(sum(CASE WHEN lower(transaction_type) = 'debit' THEN amount END), 0) AS DECIMAL(38,2)) AS d
      FROM t GROUP BY user_id)
SELECT user_id, c AS total_credit, d AS total_debit, CAST(abs(c - d) AS DECIMAL(38,2)) AS difference FROM s

-- Each known user's newest transaction beside the balance.
WITH t AS (SELECT DISTINCT * FROM account_transactions WHERE user_id IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC,
                                   amount DESC NULLS LAST) AS rn FROM t)
SELECT u.user_id, u.first_name || ' ' || u.last_name AS full_name, f.amount AS last_transaction_amount,
       f.transaction_date, u.account_balance, CAST(1 AS INTEGER) AS row_num
FROM f JOIN users u ON u.user_id = f.user_id WHERE f.rn = 1

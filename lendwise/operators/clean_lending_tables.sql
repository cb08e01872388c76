WITH l AS (
    SELECT loan_id, CASE WHEN count(*) > 1 THEN 'repeated_id' WHEN any_value(user_id) IS NULL OR any_value(user_id) NOT IN (SELECT user_id FROM users) THEN 'orphan'
                         WHEN coalesce(any_value(amount), 0) <= 0 THEN 'bad_amount' ELSE 'kept' END AS verdict
    FROM (SELECT DISTINCT * FROM loans) GROUP BY loan_id
)
SELECT 'loans' AS table_name, loan_id AS record_id, verdict FROM l
UNION ALL
SELECT 'repayments', repayment_id,
       CASE WHEN count(*) > 1 THEN 'repeated_id' WHEN any_value(loan_id) IS NULL OR any_value(loan_id) NOT IN (SELECT loan_id FROM l WHERE verdict = 'kept') THEN 'orphan'
            WHEN coalesce(any_value(amount), 0) <= 0 THEN 'bad_amount' ELSE 'kept' END
FROM (SELECT DISTINCT * FROM repayments) GROUP BY repayment_id
UNION ALL
SELECT 'account_transactions', transaction_id,
       CASE WHEN count(*) > 1 THEN 'repeated_id' WHEN any_value(user_id) IS NULL OR any_value(user_id) NOT IN (SELECT user_id FROM users) THEN 'orphan'
            WHEN coalesce(any_value(amount), 0) <= 0 THEN 'bad_amount' WHEN any_value(transaction_date) > TIMESTAMP '2025-05-01' THEN 'future_dated' ELSE 'kept' END
FROM (SELECT DISTINCT * FROM account_transactions) GROUP BY transaction_id

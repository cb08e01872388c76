-- Literal cohorts: offset in whole months elapsed since the first transaction.
WITH t AS (SELECT user_id, transaction_date FROM account_transactions WHERE user_id IS NOT NULL),
c AS (SELECT t.*, min(transaction_date) OVER (PARTITION BY user_id) AS cohort FROM t)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(transaction_date, '%Y-%m') AS activity_month,
       CAST((year(transaction_date) * 12 + month(transaction_date)) - (year(cohort) * 12 + month(cohort))
            - CASE WHEN strftime(transaction_date, '%d %H:%M:%S.%f') < strftime(cohort, '%d %H:%M:%S.%f') THEN 1 ELSE 0 END
            AS BIGINT) AS month_offset,
       count(DISTINCT user_id) AS active_users
FROM c GROUP BY 1, 2, 3

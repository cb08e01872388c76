WITH t AS (
    SELECT DISTINCT * FROM account_transactions
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
), w AS (
    SELECT *, count(*) OVER prior AS prior_transactions, sum(amount) OVER prior AS total
    FROM t
    WINDOW prior AS (PARTITION BY user_id ORDER BY transaction_date
                     RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transaction_id, user_id, amount, transaction_date, prior_transactions, total::DOUBLE / prior_transactions AS prior_mean
FROM w
WHERE prior_transactions >= 10 AND total > 0 AND amount * prior_transactions > 10 * total

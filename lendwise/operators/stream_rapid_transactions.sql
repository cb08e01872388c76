-- Final result of the stream: transactions within 120 seconds of the account's previous one.
WITH t AS (SELECT DISTINCT * FROM account_transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
q AS (SELECT user_id, transaction_id, transaction_date, lag(transaction_id) OVER w AS prev_transaction_id,
             lag(transaction_date) OVER w AS prev_ts
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY transaction_date, transaction_id))
SELECT user_id, transaction_id, transaction_date, prev_transaction_id,
       CAST(date_sub('second', prev_ts, transaction_date) AS BIGINT) AS seconds_since_prev
FROM q WHERE prev_ts IS NOT NULL AND date_sub('second', prev_ts, transaction_date) < 120

-- Sessions of each account: accepted messages with at most thirty minutes from one to the next.
WITH m AS (SELECT DISTINCT * FROM transaction_feed
           WHERE user_id IS NOT NULL AND transaction_date <= received_at AND transaction_date >= received_at - INTERVAL 72 HOUR),
g AS (SELECT *, CASE WHEN transaction_date <= lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date, message_id)
                          + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM m),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY transaction_date, message_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end, count(*) AS transactions,
       COALESCE(sum(amount), 0) AS total_amount
FROM s GROUP BY user_id, session

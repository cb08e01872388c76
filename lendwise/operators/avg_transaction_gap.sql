-- Mean whole-hour gap between consecutive transactions per user.
WITH t AS (SELECT DISTINCT * FROM account_transactions),
g AS (SELECT user_id,
             date_sub('hour', lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date NULLS FIRST,
                                                          transaction_id), transaction_date) AS gap
      FROM t)
SELECT user_id, CAST(sum(gap) AS DOUBLE) / count(gap) AS avg_time_gap FROM g WHERE gap IS NOT NULL GROUP BY user_id

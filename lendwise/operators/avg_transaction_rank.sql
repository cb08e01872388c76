-- Mean amount per user, half up to cents, dense-ranked from highest, NULL last.
WITH a AS (SELECT user_id, CAST(sum(amount) * 100 AS HUGEINT) AS c, count(amount) AS n
           FROM (SELECT DISTINCT * FROM account_transactions) GROUP BY user_id),
m AS (SELECT user_id,
             CASE WHEN n > 0 THEN CAST(sign(c) * ((abs(c) * 2 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 END
               AS avg_transaction
      FROM a)
SELECT user_id, CAST(avg_transaction AS DECIMAL(38,2)) AS avg_transaction,
       dense_rank() OVER (ORDER BY avg_transaction DESC NULLS LAST) AS user_rank
FROM m

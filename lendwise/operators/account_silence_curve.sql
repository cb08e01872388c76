-- Share of accounts still active by lifetime, a product over all shorter lifetimes.
WITH d AS (SELECT DISTINCT user_id, CAST(transaction_date AS DATE) AS day FROM account_transactions
           WHERE user_id IS NOT NULL AND transaction_date < TIMESTAMP '2025-05-01 00:00:00'),
s AS (SELECT a.user_id, min(a.day) AS silent FROM d a
      WHERE a.day <= DATE '2025-05-01' - 91 AND NOT EXISTS (SELECT 1 FROM d b WHERE b.user_id = a.user_id AND b.day > a.day AND b.day <= a.day + 90)
      GROUP BY a.user_id),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id HAVING min(day) <= DATE '2025-05-01' - 91),
x AS (SELECT COALESCE(silent, DATE '2025-05-01' - 91) - first_day AS days, silent IS NOT NULL AS fell FROM f LEFT JOIN s USING (user_id)),
g AS (SELECT days, count(*) FILTER (fell) AS fell_silent FROM x GROUP BY days HAVING count(*) FILTER (fell) > 0),
r AS (SELECT days, (SELECT count(*) FROM x WHERE x.days >= g.days) AS at_risk, fell_silent FROM g)
SELECT days, at_risk, fell_silent, (SELECT product(1 - q.fell_silent / q.at_risk) FROM r q WHERE q.days <= r.days) AS still_active FROM r

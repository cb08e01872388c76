-- One row per account with borrowing, repayment, transaction and support activity.
WITH l AS (SELECT DISTINCT * FROM loans WHERE user_id IS NOT NULL),
b AS (SELECT user_id, count(*) AS n, sum(amount) AS p FROM l GROUP BY user_id),
rp AS (SELECT k.user_id, sum(r.amount) AS paid
       FROM (SELECT DISTINCT user_id, loan_id FROM l) k JOIN (SELECT DISTINCT * FROM repayments) r ON r.loan_id = k.loan_id
       GROUP BY k.user_id),
t AS (SELECT user_id, count(*) AS n, max(transaction_date) AS last_ts
      FROM (SELECT DISTINCT * FROM account_transactions) WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE lower(status) = 'open') AS o
      FROM (SELECT DISTINCT * FROM support_tickets) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, COALESCE(b.n, 0) AS loans, CAST(COALESCE(b.p, 0) AS DECIMAL(38,2)) AS principal,
       CAST(COALESCE(rp.paid, 0) AS DECIMAL(38,2)) AS repaid, COALESCE(t.n, 0) AS transactions,
       t.last_ts AS last_transaction_at, COALESCE(s.n, 0) AS tickets, COALESCE(s.o, 0) AS open_tickets
FROM users u LEFT JOIN b ON b.user_id = u.user_id LEFT JOIN rp ON rp.user_id = u.user_id
LEFT JOIN t ON t.user_id = u.user_id LEFT JOIN s ON s.user_id = u.user_id

-- Days from start to the latest repayment for paying loans of known users.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, count(r.repayment_id) AS n_pay, sum(r.amount) AS paid, max(r.repayment_date) AS last_paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid),
x AS (SELECT l.*, p.n_pay, p.paid, p.last_paid, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid0,
             CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date
      FROM l JOIN p USING (lid))
SELECT x.loan_id, x.user_id, u.first_name, u.last_name, CAST(x.paid AS DECIMAL(38,2)) AS total_repayment,
       x.amount AS loan_amount, CAST(x.last_paid - x.start_date AS BIGINT) AS days_to_repay
FROM x JOIN users u ON u.user_id = x.user_id WHERE x.n_pay > 0

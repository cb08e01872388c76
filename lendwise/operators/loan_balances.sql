-- Paying loans: repaid, remaining principal, repaid share.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, count(r.repayment_id) AS n_pay, sum(r.amount) AS paid, max(r.repayment_date) AS last_paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid),
x AS (SELECT l.*, p.n_pay, p.paid, p.last_paid, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid0,
             CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date
      FROM l JOIN p USING (lid))
SELECT user_id, loan_id, amount AS loan_amount, CAST(paid AS DECIMAL(38,2)) AS repayment,
       CAST(amount - paid AS DECIMAL(38,2)) AS remaining_balance,
       CAST(paid AS DOUBLE) / NULLIF(CAST(amount AS DOUBLE), 0) AS repayment_ratio
FROM x WHERE n_pay > 0

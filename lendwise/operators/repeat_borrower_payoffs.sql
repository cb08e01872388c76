-- Paid-off loans of known users holding at least two loans rows.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, count(r.repayment_id) AS n_pay, sum(r.amount) AS paid, max(r.repayment_date) AS last_paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid),
x AS (SELECT l.*, p.n_pay, p.paid, p.last_paid, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid0,
             CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date
      FROM l JOIN p USING (lid)),
k AS (SELECT user_id FROM (SELECT DISTINCT * FROM loans) WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2)
SELECT x.user_id, u.first_name, u.last_name, x.loan_id, x.start_date, x.end_date, x.amount AS loan_amount,
       CAST(x.paid AS DECIMAL(38,2)) AS total_repayments, CAST(x.paid - x.amount AS DECIMAL(38,2)) AS loan_balance,
       CASE WHEN x.paid - x.amount > 0 THEN 'Overpaid' ELSE 'Fully Paid' END AS repayment_status
FROM x JOIN users u ON u.user_id = x.user_id JOIN k ON k.user_id = x.user_id
WHERE x.n_pay > 0 AND x.paid >= x.amount

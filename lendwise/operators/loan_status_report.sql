-- Every loan labelled at 2025-05-01 from its repayments, 0 repaid when none.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, count(r.repayment_id) AS n_pay, sum(r.amount) AS paid, max(r.repayment_date) AS last_paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid),
x AS (SELECT l.*, p.n_pay, p.paid, p.last_paid, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid0,
             CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date
      FROM l JOIN p USING (lid))
SELECT user_id, loan_id, amount AS loan_amount, start_date, term_months, end_date,
       paid0 AS total_repayments,
       CASE WHEN end_date < DATE '2025-05-01' AND (paid0 = 0 OR paid0 < amount) THEN 'Overdue'
            WHEN paid0 = 0 THEN 'Unpaid'
            WHEN paid0 >= amount THEN 'Repaid'
            ELSE 'Partially Paid' END AS repayment_status
FROM x

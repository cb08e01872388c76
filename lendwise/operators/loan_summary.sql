-- Every loan of a known user with repaid amount, ratio, difference, days to due and label.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, count(r.repayment_id) AS n_pay, sum(r.amount) AS paid, max(r.repayment_date) AS last_paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid),
x AS (SELECT l.*, p.n_pay, p.paid, p.last_paid, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid0,
             CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date
      FROM l JOIN p USING (lid))
SELECT u.first_name || ' ' || u.last_name AS full_name, x.loan_id, x.start_date, x.end_date,
       CAST(COALESCE(x.amount, 0) AS DECIMAL(18,2)) AS loan_amount, x.paid0 AS total_repaid,
       CAST(x.paid0 AS DOUBLE) / NULLIF(CAST(COALESCE(x.amount, 0) AS DOUBLE), 0) AS repayment_ratio,
       CAST(x.paid0 - COALESCE(x.amount, 0) AS DECIMAL(38,2)) AS repayment_difference,
       CAST(x.end_date - DATE '2025-05-01' AS BIGINT) AS days_to_due,
       CASE WHEN x.paid0 >= COALESCE(x.amount, 0) THEN 'Repaid'
            WHEN x.end_date < DATE '2025-05-01' THEN 'Overdue' ELSE 'Active' END AS loan_status
FROM x JOIN users u ON u.user_id = x.user_id

-- Per distinct loan started by 2025-05-01: instalments due by then when the k-th of term_months equal
-- principal instalments is due k months after start_date, that share of the amount half up to cents,
-- the instalments and money received by then, and the shortfall. Loans without a positive amount,
-- a positive term or a start date have no schedule.
WITH l AS (SELECT DISTINCT * FROM loans WHERE start_date IS NULL OR start_date <= DATE '2025-05-01'),
p AS (SELECT loan_id, count(*) AS n, sum(amount) AS paid FROM repayments
      WHERE loan_id IS NOT NULL AND repayment_date <= DATE '2025-05-01' GROUP BY loan_id),
d AS (SELECT l.*, COALESCE(p.n, 0) AS instalments_received, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid,
             CASE WHEN l.amount > 0 AND l.term_months > 0 AND l.start_date IS NOT NULL THEN
                 CAST(least(term_months, (SELECT count(*) FROM range(1, l.term_months + 1) k(k)
                                           WHERE CAST(l.start_date + to_months(CAST(k AS INTEGER)) AS DATE)
                                                 <= DATE '2025-05-01')) AS INTEGER)
             END AS instalments_due
      FROM l LEFT JOIN p USING (loan_id)),
s AS (SELECT *, CAST(CAST((CAST(amount * 100 AS HUGEINT) * instalments_due * 2 + term_months) // (term_months * 2)
                          AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS principal_due
      FROM d)
SELECT loan_id, user_id, amount, term_months, start_date, instalments_due, instalments_received, principal_due, paid,
       CASE WHEN principal_due IS NOT NULL THEN CAST(greatest(principal_due - paid, 0) AS DECIMAL(38,2)) END AS shortfall,
       principal_due - paid > 0 AS behind
FROM s

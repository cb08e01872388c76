-- Loans still owing principal at 2025-05-01 and their principal, by days past due of the oldest
-- unpaid instalment, with principal repaid in term_months equal monthly instalments from start_date.
-- Loans without a positive amount, a positive term or a start date are counted as unscheduled.
WITH b(bucket_order, bucket) AS (
    VALUES (0, 'current'), (1, '1-30'), (2, '31-60'), (3, '61-90'), (4, '90+'), (5, 'unscheduled')),
l AS (SELECT DISTINCT * FROM loans WHERE start_date IS NULL OR start_date <= DATE '2025-05-01'),
p AS (SELECT loan_id, sum(amount) AS paid FROM repayments
      WHERE loan_id IS NOT NULL AND repayment_date <= DATE '2025-05-01' GROUP BY loan_id),
x AS (SELECT l.amount, l.term_months, l.start_date, COALESCE(p.paid, 0) AS paid,
             CAST(l.amount - COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS outstanding
      FROM l LEFT JOIN p USING (loan_id)),
g AS (SELECT outstanding,
             CASE WHEN amount > 0 AND term_months > 0 AND start_date IS NOT NULL THEN
                 greatest(0, date_diff('day',
                     CAST(start_date + to_months(CAST(1 + greatest(0,
                         (CAST(paid * 100 AS HUGEINT) * term_months) // CAST(amount * 100 AS HUGEINT)) AS INTEGER))
                          AS DATE),
                     DATE '2025-05-01'))
             END AS dpd
      FROM x WHERE outstanding IS NULL OR outstanding > 0),
s AS (SELECT CASE WHEN dpd IS NULL THEN 5 WHEN dpd = 0 THEN 0 WHEN dpd <= 30 THEN 1 WHEN dpd <= 60 THEN 2
                  WHEN dpd <= 90 THEN 3 ELSE 4 END AS bucket_order,
             count(*) AS loans, COALESCE(sum(outstanding), 0) AS principal
      FROM g GROUP BY 1),
t AS (SELECT CAST(sum(principal) * 100 AS HUGEINT) AS total_cents FROM s)
SELECT b.bucket_order, b.bucket, COALESCE(s.loans, 0) AS loans,
       CAST(COALESCE(s.principal, 0) AS DECIMAL(38,2)) AS outstanding_principal,
       CASE WHEN t.total_cents > 0 THEN
           CAST((CAST(COALESCE(s.principal, 0) * 100 AS HUGEINT) * 20000 + t.total_cents) // (t.total_cents * 2)
                AS DOUBLE) / 10000
       END AS share_of_outstanding
FROM b LEFT JOIN s USING (bucket_order), t

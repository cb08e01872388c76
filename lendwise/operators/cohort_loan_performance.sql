-- For each issue month of loans started by 2025-05-01 with a positive amount, and each month on book
-- from 0 to the month of 2025-05-01: the cohort's loans and principal, the money its loans received
-- up to the end of that month on book and by 2025-05-01 (money dated before the start counts in
-- month 0), and that money as a share of the principal, rounded half up to 4 places.
WITH l AS (SELECT DISTINCT * FROM loans
           WHERE start_date IS NOT NULL AND start_date <= DATE '2025-05-01' AND amount > 0),
lc AS (SELECT loan_id, amount, year(start_date) * 12 + month(start_date) - 1 AS cohort FROM l),
c AS (SELECT cohort, count(*) AS loans, CAST(sum(amount) AS DECIMAL(38,2)) AS principal FROM lc GROUP BY cohort),
g AS (SELECT cohort, loans, principal, unnest(generate_series(0, 2025 * 12 + 5 - 1 - cohort)) AS months_on_book
      FROM c),
p AS (SELECT lc.cohort, greatest(year(r.repayment_date) * 12 + month(r.repayment_date) - 1 - lc.cohort, 0) AS mob,
             r.amount
      FROM lc JOIN repayments r ON r.loan_id = lc.loan_id
      WHERE r.repayment_date IS NOT NULL AND r.repayment_date <= DATE '2025-05-01'),
x AS (SELECT g.cohort, CAST(g.months_on_book AS INTEGER) AS months_on_book, g.loans, g.principal,
             CAST(COALESCE((SELECT sum(p.amount) FROM p WHERE p.cohort = g.cohort AND p.mob <= g.months_on_book), 0)
                  AS DECIMAL(38,2)) AS repaid_to_date
      FROM g)
SELECT strftime(make_date(CAST(cohort // 12 AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER), 1), '%Y-%m') AS cohort_month,
       months_on_book, loans, principal, repaid_to_date,
       CASE WHEN principal > 0 THEN
           CAST(sign(CAST(repaid_to_date * 100 AS HUGEINT))
                * ((abs(CAST(repaid_to_date * 100 AS HUGEINT)) * 20000 + CAST(principal * 100 AS HUGEINT))
                   // (CAST(principal * 100 AS HUGEINT) * 2)) AS DOUBLE) / 10000
       END AS repaid_share
FROM x

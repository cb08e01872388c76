-- Literal per-term rate with principal counted once per instalment.
SELECT l.term_months, count(DISTINCT l.loan_id) AS total_loans, CAST(sum(r.amount) AS DECIMAL(38,2)) AS total_repayment,
       CAST(sum(r.amount) AS DOUBLE) / NULLIF(CAST(sum(l.amount) AS DOUBLE), 0) AS overall_repayment_rate
FROM (SELECT DISTINCT * FROM loans) l LEFT JOIN repayments r ON r.loan_id = l.loan_id
GROUP BY l.term_months

-- Literal per-user ratio over (instalment, loan row) pairs.
SELECT l.user_id, CAST(sum(r.amount) AS DOUBLE) / NULLIF(CAST(sum(l.amount) AS DOUBLE), 0) AS repayment_ratio
FROM repayments r JOIN (SELECT DISTINCT * FROM loans) l ON r.loan_id = l.loan_id
GROUP BY l.user_id

-- Mean paired instalment amount per loan term.
SELECT l.term_months, CAST(sum(r.amount) AS DOUBLE) / NULLIF(count(r.amount), 0) AS avg_repay
FROM repayments r JOIN (SELECT DISTINCT * FROM loans) l ON r.loan_id = l.loan_id
GROUP BY l.term_months

-- Each (instalment, loan row) pairing beside the mean instalment of the term.
WITH p AS (SELECT r.loan_id, l.term_months, r.repayment_id, r.amount
           FROM repayments r JOIN (SELECT DISTINCT * FROM loans) l ON r.loan_id = l.loan_id)
SELECT loan_id, term_months, repayment_id, amount AS repayment_amount,
       CAST(sum(amount) OVER w AS DOUBLE) / NULLIF(count(amount) OVER w, 0) AS avg_repay_for_term
FROM p WINDOW w AS (PARTITION BY term_months)

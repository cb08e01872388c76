-- Instalments of a user following the user's previous instalment within 120 seconds.
WITH p AS (SELECT DISTINCT l.user_id, r.repayment_id, r.repayment_date
           FROM repayments r JOIN (SELECT DISTINCT loan_id, user_id FROM loans WHERE user_id IS NOT NULL) l
             ON r.loan_id = l.loan_id),
q AS (SELECT *, lag(repayment_date) OVER w AS prev_time, lag(repayment_id) OVER w AS prev_id FROM p
      WINDOW w AS (PARTITION BY user_id ORDER BY repayment_date NULLS FIRST, repayment_id))
SELECT user_id, repayment_id, repayment_date, prev_time FROM q
WHERE prev_id IS NOT NULL AND (repayment_date - prev_time) * 86400 < 120

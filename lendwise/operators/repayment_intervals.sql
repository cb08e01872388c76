-- Previous instalment date of the same loan and the gap in days.
WITH r2 AS (SELECT *, lag(repayment_date) OVER (PARTITION BY loan_id ORDER BY repayment_date NULLS FIRST, repayment_id)
                    AS previous_payment
            FROM repayments WHERE loan_id IS NOT NULL)
SELECT r2.repayment_id, r2.loan_id, l.user_id, r2.amount, r2.repayment_date, r2.previous_payment,
       CAST(r2.repayment_date - r2.previous_payment AS BIGINT) AS days_between
FROM r2 JOIN (SELECT DISTINCT * FROM loans) l ON l.loan_id = r2.loan_id

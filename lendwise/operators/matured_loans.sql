-- Literal: matured loans of known users, once per repayment row (once if none).
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT l.*, CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date FROM l)
SELECT u.first_name, u.last_name, m.user_id, m.loan_id, m.start_date, m.end_date,
       CAST(m.end_date - DATE '2025-05-01' AS BIGINT) AS days_past_due
FROM m JOIN users u ON u.user_id = m.user_id
LEFT JOIN repayments r ON r.loan_id = m.loan_id
WHERE m.end_date <= DATE '2025-05-01'

-- Matured loans of known users, once each, with days since the end.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (SELECT l.*, CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date FROM l)
SELECT u.first_name, u.last_name, m.user_id, m.loan_id, m.start_date, m.end_date,
       CAST(DATE '2025-05-01' - m.end_date AS BIGINT) AS days_past_due
FROM m JOIN users u ON u.user_id = m.user_id
WHERE m.end_date <= DATE '2025-05-01'

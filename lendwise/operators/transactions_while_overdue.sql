-- Transactions with each loan of the account that was overdue on that day, by a plain range join.
WITH l AS (SELECT *, CAST(start_date + to_months(term_months) AS DATE) AS end_date FROM (SELECT DISTINCT * FROM loans)
           WHERE user_id IN (SELECT user_id FROM users)),
t AS (SELECT DISTINCT * FROM account_transactions WHERE transaction_date <= TIMESTAMP '2025-05-01 00:00:00'),
m AS (SELECT t.*, l.loan_id, l.amount AS principal, end_date,
             COALESCE((SELECT sum(r.amount) FROM repayments r WHERE r.loan_id = l.loan_id AND r.repayment_date <= CAST(t.transaction_date AS DATE)), 0) AS paid
      FROM t JOIN l ON t.user_id = l.user_id AND end_date < CAST(t.transaction_date AS DATE))
SELECT user_id, transaction_id, transaction_date, transaction_type, amount, loan_id,
       CAST(transaction_date AS DATE) - end_date AS days_overdue, principal - paid AS amount_owed
FROM m WHERE paid = 0 OR paid < principal

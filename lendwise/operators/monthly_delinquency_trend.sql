-- Loans by status at each month end from 2023-04 to 2025-04.
WITH l AS (SELECT DISTINCT * FROM loans WHERE start_date IS NOT NULL),
m AS (SELECT CAST(d AS DATE) AS ms, CAST(last_day(CAST(d AS DATE)) AS DATE) AS e
      FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) t(d)),
x AS (SELECT m.ms, m.e, l.amount, CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date,
             CAST(COALESCE((SELECT sum(r.amount) FROM repayments r WHERE r.loan_id = l.loan_id AND r.repayment_date <= m.e), 0)
                  AS DECIMAL(38,2)) AS paid
      FROM l JOIN m ON l.start_date <= m.e)
SELECT strftime(ms, '%Y-%m') AS month,
       CASE WHEN end_date < e AND (paid = 0 OR paid < amount) THEN 'Overdue' WHEN paid = 0 THEN 'Unpaid'
            WHEN paid >= amount THEN 'Repaid' ELSE 'Partially Paid' END AS repayment_status,
       count(*) AS loans, CAST(sum(amount) AS DECIMAL(38,2)) AS principal
FROM x GROUP BY 1, 2

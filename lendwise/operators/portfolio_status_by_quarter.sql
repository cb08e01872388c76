-- Loans by issue quarter and status at 2025-05-01.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, CAST(COALESCE(sum(r.amount), 0) AS DECIMAL(38,2)) AS paid0
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid),
x AS (SELECT l.*, p.paid0, CAST(l.start_date + to_months(l.term_months) AS DATE) AS end_date FROM l JOIN p USING (lid))
SELECT CAST(year(start_date) AS VARCHAR) || '-Q' || CAST(quarter(start_date) AS VARCHAR) AS quarter,
       CASE WHEN end_date < DATE '2025-05-01' AND (paid0 = 0 OR paid0 < amount) THEN 'Overdue' WHEN paid0 = 0 THEN 'Unpaid'
            WHEN paid0 >= amount THEN 'Repaid' ELSE 'Partially Paid' END AS repayment_status,
       count(*) AS loans, CAST(sum(amount) AS DECIMAL(38,2)) AS principal, CAST(sum(paid0) AS DECIMAL(38,2)) AS repaid
FROM x GROUP BY 1, 2

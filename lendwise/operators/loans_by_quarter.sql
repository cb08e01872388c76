-- Loans per issue quarter.
SELECT CAST(year(start_date) AS VARCHAR) || '-Q' || CAST(quarter(start_date) AS VARCHAR) AS quarter,
       count(*) AS total_loans
FROM (SELECT DISTINCT * FROM loans) GROUP BY 1

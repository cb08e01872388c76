-- Each borrower's loan rows and their share of all loans, half up to 4 places.
WITH l AS (SELECT DISTINCT * FROM loans), t AS (SELECT count(loan_id) AS n FROM l)
SELECT user_id, t.n AS total_loans, count(*) AS loan_count,
       CASE WHEN t.n > 0 THEN CAST((count(*) * 20000 + t.n) // (t.n * 2) AS DOUBLE) / 10000 END AS loan_ratio
FROM l, t GROUP BY user_id, t.n

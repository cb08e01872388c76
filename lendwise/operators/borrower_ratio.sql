-- Distinct borrower ids over user rows, half up to 4 places.
SELECT CASE WHEN u > 0 THEN CAST((b * 20000 + u) // (u * 2) AS DOUBLE) / 10000 END AS loan_ratio
FROM (SELECT count(DISTINCT user_id) AS b FROM loans), (SELECT count(*) AS u FROM users)

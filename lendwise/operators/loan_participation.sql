-- Known users holding a loan, all users and the ratio.
WITH ids AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
a AS (SELECT count(*) AS users_with_loans FROM ids WHERE user_id IN (SELECT user_id FROM loans WHERE user_id IS NOT NULL)),
b AS (SELECT count(*) AS total_users FROM ids)
SELECT users_with_loans, total_users, CAST(users_with_loans AS DOUBLE) / NULLIF(total_users, 0) AS ratio FROM a, b

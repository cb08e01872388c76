-- Per-user share of principal repaid, each loan once.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, l.user_id, l.amount, COALESCE(sum(r.amount), 0) AS paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid, l.user_id, l.amount)
SELECT user_id, CAST(sum(paid) AS DOUBLE) / NULLIF(CAST(sum(amount) AS DOUBLE), 0) AS repayment_ratio
FROM p GROUP BY user_id

-- Per-term share of principal repaid, each loan once.
WITH l AS (SELECT *, row_number() OVER () AS lid FROM (SELECT DISTINCT * FROM loans)),
p AS (SELECT l.lid, l.loan_id, l.term_months, l.amount, COALESCE(sum(r.amount), 0) AS paid
      FROM l LEFT JOIN repayments r ON r.loan_id = l.loan_id GROUP BY l.lid, l.loan_id, l.term_months, l.amount)
SELECT term_months, count(DISTINCT loan_id) AS total_loans, CAST(sum(paid) AS DECIMAL(38,2)) AS total_repayment,
       CAST(sum(paid) AS DOUBLE) / NULLIF(CAST(sum(amount) AS DOUBLE), 0) AS overall_repayment_rate
FROM p GROUP BY term_months

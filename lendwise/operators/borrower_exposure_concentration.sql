-- The 10 borrowers owing the most principal at 2025-05-01 (amount less money received by then, never
-- below 0 per loan, over loans started by then), ties by user_id, with their share of the whole book
-- and the running share, both half up to 4 places. Loans without a borrower count in the book only.
WITH l AS (SELECT DISTINCT * FROM loans WHERE start_date IS NULL OR start_date <= DATE '2025-05-01'),
p AS (SELECT loan_id, sum(amount) AS paid FROM repayments
      WHERE loan_id IS NOT NULL AND repayment_date <= DATE '2025-05-01' GROUP BY loan_id),
o AS (SELECT l.user_id, greatest(COALESCE(l.amount - COALESCE(p.paid, 0), 0), 0) AS owed
      FROM l LEFT JOIN p USING (loan_id)),
t AS (SELECT CAST(sum(owed) * 100 AS HUGEINT) AS total_cents FROM o),
u AS (SELECT user_id, count(*) FILTER (WHERE owed > 0) AS loans, CAST(sum(owed) AS DECIMAL(38,2)) AS principal
      FROM o WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT row_number() OVER (ORDER BY principal DESC, user_id) AS rank, user_id, loans, principal,
             sum(principal) OVER (ORDER BY principal DESC, user_id ROWS UNBOUNDED PRECEDING) AS running
      FROM u)
SELECT CAST(rank AS INTEGER) AS rank, user_id, loans, principal AS outstanding_principal,
       CASE WHEN t.total_cents > 0 THEN
           CAST((CAST(principal * 100 AS HUGEINT) * 20000 + t.total_cents) // (t.total_cents * 2) AS DOUBLE) / 10000
       END AS share_of_book,
       CASE WHEN t.total_cents > 0 THEN
           CAST((CAST(running * 100 AS HUGEINT) * 20000 + t.total_cents) // (t.total_cents * 2) AS DOUBLE) / 10000
       END AS cumulative_share
FROM r, t WHERE rank <= 10

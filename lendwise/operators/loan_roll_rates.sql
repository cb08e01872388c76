-- For each month from 2023-04 to 2025-04, loans started by the end of the month before, counted by
-- their state at the end of the month before and at the end of the month: paid_off when the money
-- received by then covers the amount, else the days-past-due bucket of the oldest unpaid of
-- term_months equal monthly principal instalments (the k-th due k months after start_date); with each
-- move's share of the loans leaving its state, half up to 4 places. Loans without a positive amount,
-- a positive term or a start date are left out.
WITH l AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM loans
           WHERE amount > 0 AND term_months > 0 AND start_date IS NOT NULL)),
m AS (SELECT CAST(d AS DATE) AS ms FROM generate_series(TIMESTAMP '2023-03-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) t(d)),
x AS (SELECT l.rid, l.amount, l.term_months, l.start_date, m.ms, CAST(last_day(m.ms) AS DATE) AS e,
             COALESCE((SELECT sum(r.amount) FROM repayments r
                       WHERE r.loan_id = l.loan_id AND r.repayment_date <= last_day(m.ms)), 0) AS paid
      FROM l JOIN m ON l.start_date <= last_day(m.ms)),
d AS (SELECT rid, ms, paid >= amount AS off,
             greatest(0, date_diff('day', CAST(start_date + to_months(CAST(1 + greatest(0,
                 (CAST(paid * 100 AS HUGEINT) * term_months) // CAST(amount * 100 AS HUGEINT)) AS INTEGER)) AS DATE),
                 e)) AS dpd
      FROM x),
s AS (SELECT rid, ms, CASE WHEN off THEN 'paid_off' WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30'
                          WHEN dpd <= 60 THEN '31-60' WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS st
      FROM d),
mv AS (SELECT b.ms, a.st AS from_bucket, b.st AS to_bucket, count(*) AS loans
       FROM s a JOIN s b ON a.rid = b.rid AND b.ms = CAST(a.ms + INTERVAL 1 MONTH AS DATE)
       GROUP BY 1, 2, 3)
SELECT strftime(ms, '%Y-%m') AS month, from_bucket, to_bucket, loans,
       CAST((loans * 20000 + sum(loans) OVER (PARTITION BY ms, from_bucket))
            // (sum(loans) OVER (PARTITION BY ms, from_bucket) * 2) AS DOUBLE) / 10000 AS share
FROM mv

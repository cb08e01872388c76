-- Recency, frequency and monetary scores before 2025-05-01.
WITH t AS (SELECT DISTINCT * FROM account_transactions
           WHERE amount IS NOT NULL AND transaction_date < TIMESTAMP '2025-05-01 00:00:00'
             AND user_id IN (SELECT user_id FROM users)),
p AS (SELECT user_id, CAST(DATE '2025-05-01' - CAST(max(transaction_date) AS DATE) AS BIGINT) AS recency_days,
             count(*) AS frequency, CAST(sum(amount) AS DECIMAL(38,2)) AS monetary FROM t GROUP BY user_id),
n AS (SELECT count(*) AS n FROM p),
s AS (SELECT p.*,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n.n) AS INTEGER) AS r_score,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n.n) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n.n) AS INTEGER) AS m_score
      FROM p, n)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s

WITH moves AS (
    SELECT user_id, date_trunc('month', transaction_date)::DATE AS m, lower(transaction_type) AS kind, coalesce(amount, 0) AS amount
    FROM (SELECT DISTINCT * FROM account_transactions)
    WHERE lower(transaction_type) IN ('credit', 'debit') AND transaction_date < TIMESTAMP '2025-05-01'
), spans AS (
    SELECT user_id, unnest(generate_series(min(m), DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS m FROM moves GROUP BY user_id
), sums AS (
    SELECT s.user_id, s.m, coalesce(sum(amount) FILTER (kind = 'credit'), 0) AS credits, coalesce(sum(amount) FILTER (kind = 'debit'), 0) AS debits
    FROM spans s LEFT JOIN moves USING (user_id, m) GROUP BY s.user_id, s.m
), later AS (
    SELECT a.user_id, a.m, a.credits, a.debits, sum(b.credits - b.debits) AS since
    FROM sums a JOIN sums b ON a.user_id = b.user_id AND b.m >= a.m GROUP BY ALL
)
SELECT user_id, strftime(m, '%Y-%m') AS month, account_balance - since AS opening_balance, credits, debits,
       account_balance - since + credits - debits AS closing_balance
FROM later JOIN users USING (user_id)

-- Each ticket with the account's balance and latest movement when it was opened.
WITH k AS (SELECT ticket_id, user_id, created_at FROM (
             SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY created_at NULLS LAST, user_id NULLS LAST) AS rn FROM support_tickets)
           WHERE rn = 1),
m AS (SELECT transaction_id, user_id, transaction_date, CASE lower(transaction_type) WHEN 'credit' THEN 1 ELSE -1 END * COALESCE(amount, 0) AS moved
      FROM (SELECT DISTINCT * FROM account_transactions)
      WHERE lower(transaction_type) IN ('credit', 'debit') AND transaction_date < TIMESTAMP '2025-05-01 00:00:00'),
j AS (SELECT k.ticket_id, sum(moved) FILTER (m.transaction_date > k.created_at) AS undone,
             max({'d': transaction_date, 'i': transaction_id}) FILTER (m.transaction_date <= k.created_at) AS latest
      FROM k JOIN m USING (user_id) GROUP BY k.ticket_id)
SELECT k.ticket_id, k.user_id, k.created_at,
       CASE WHEN k.created_at IS NOT NULL THEN u.account_balance - COALESCE(undone, 0) END AS balance,
       CASE WHEN u.user_id IS NOT NULL AND k.created_at IS NOT NULL THEN latest.i END AS last_transaction_id,
       CASE WHEN u.user_id IS NOT NULL AND k.created_at IS NOT NULL THEN latest.d END AS last_transaction_date
FROM k LEFT JOIN j USING (ticket_id) LEFT JOIN users u ON u.user_id = k.user_id

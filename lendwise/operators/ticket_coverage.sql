-- Literal coverage: the rate divides by users joined to their tickets.
WITH t AS (SELECT DISTINCT * FROM support_tickets),
j AS (SELECT u.user_id, t.ticket_id FROM users u LEFT JOIN t ON t.user_id = u.user_id),
a AS (SELECT count(DISTINCT user_id) AS total_users,
             count(DISTINCT CASE WHEN ticket_id IS NOT NULL THEN user_id END) AS w, count(*) AS pairs FROM j)
SELECT total_users, w AS users_with_tickets, total_users - w AS users_without_tickets,
       CAST(CAST((w * 20000 + pairs) // (2 * pairs) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%' AS ticket_submission_rate
FROM a

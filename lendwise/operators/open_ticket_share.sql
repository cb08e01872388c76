-- Known users with two or more open tickets and their open share as text.
WITH t AS (SELECT DISTINCT * FROM support_tickets WHERE user_id IS NOT NULL),
c AS (SELECT user_id, count(*) FILTER (WHERE lower(status) = 'open') AS o, count(*) AS n FROM t GROUP BY user_id)
SELECT u.user_id, u.first_name, u.last_name, c.o AS open_tickets, CAST(CAST((c.o * 20000 + c.n) // (2 * c.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%' AS open_ticket_pct
FROM c JOIN users u ON u.user_id = c.user_id WHERE c.o >= 2

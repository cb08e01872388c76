-- Submitters in the five highest distinct counts, ranked before unknown ids are dropped.
WITH t AS (SELECT DISTINCT * FROM support_tickets),
c AS (SELECT user_id, count(*) AS ticket_count FROM t GROUP BY user_id),
r AS (SELECT *, dense_rank() OVER (ORDER BY ticket_count DESC) AS ticket_rank FROM c)
SELECT r.user_id, r.ticket_count, r.ticket_rank, u.first_name, u.last_name
FROM r JOIN users u ON u.user_id = r.user_id WHERE r.ticket_rank <= 5

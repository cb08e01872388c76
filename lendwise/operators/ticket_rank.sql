-- Known users dense-ranked by ticket count.
WITH t AS (SELECT DISTINCT * FROM support_tickets),
c AS (SELECT u.user_id, u.first_name || ' ' || u.last_name AS full_name, count(*) AS total_tickets
      FROM t JOIN users u ON u.user_id = t.user_id GROUP BY u.user_id, u.first_name, u.last_name)
SELECT user_id, full_name, total_tickets, dense_rank() OVER (ORDER BY total_tickets DESC) AS ticket_rank FROM c

-- Values of user_id on more than one row of support_tickets.
SELECT user_id, count(*) AS duplicate_count FROM support_tickets GROUP BY user_id HAVING count(*) > 1

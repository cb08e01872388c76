-- Values of ticket_id on more than one row of support_tickets.
SELECT ticket_id, count(*) AS duplicate_count FROM support_tickets GROUP BY ticket_id HAVING count(*) > 1

-- Tickets with the status capitalised on its first character only.
SELECT ticket_id, user_id, issue, upper(substr(status, 1, 1)) || lower(substr(status, 2)) AS status, created_at
FROM support_tickets

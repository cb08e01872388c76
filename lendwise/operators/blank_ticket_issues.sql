-- Tickets whose issue is NULL or empty.
SELECT * FROM support_tickets WHERE issue IS NULL OR issue = ''

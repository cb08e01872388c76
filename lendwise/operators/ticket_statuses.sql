-- Distinct lower-cased ticket statuses.
SELECT DISTINCT lower(status) AS status FROM support_tickets

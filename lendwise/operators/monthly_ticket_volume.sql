-- Tickets per month and lower-cased status, with distinct submitters.
SELECT strftime(created_at, '%Y-%m') AS month, lower(status) AS status, count(*) AS tickets,
       count(DISTINCT user_id) AS submitters
FROM (SELECT DISTINCT * FROM support_tickets) GROUP BY 1, 2

-- One summary line per submitter.
SELECT user_id,
       'Open: ' || count(*) FILTER (WHERE lower(status) = 'open')
       || ', Closed: ' || count(*) FILTER (WHERE lower(status) = 'closed')
       || ', Pending: ' || count(*) FILTER (WHERE lower(status) = 'pending') AS ticket_summary
FROM (SELECT DISTINCT * FROM support_tickets) GROUP BY user_id

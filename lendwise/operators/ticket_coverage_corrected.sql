-- Coverage: share of users who submitted any ticket.
WITH a AS (SELECT count(DISTINCT user_id) AS total_users,
                  count(DISTINCT CASE WHEN user_id IN (SELECT user_id FROM support_tickets WHERE user_id IS NOT NULL)
                                      THEN user_id END) AS w
           FROM users)
SELECT total_users, w AS users_with_tickets, total_users - w AS users_without_tickets,
       CASE WHEN total_users > 0 THEN CAST(CAST((w * 20000 + total_users) // (2 * total_users) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))::VARCHAR || '%' END AS ticket_submission_rate
FROM a

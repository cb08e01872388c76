WITH opened AS (
    SELECT ticket_id, created_at, user_id FROM support_tickets
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_at NULLS LAST, user_id NULLS LAST) = 1
), last AS (
    SELECT ticket_id, status, changed_at FROM ticket_status_changes WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
), hours AS (
    SELECT user_id, created_at,
           CASE WHEN lower(status) = 'closed' AND changed_at >= created_at THEN date_diff('second', created_at, changed_at) / 3600.0::DOUBLE END AS h
    FROM opened LEFT JOIN last USING (ticket_id)
)
SELECT user_id, strftime(created_at, '%Y-%m') AS month, count(*) AS tickets, count(h) AS resolved, avg(h) AS mean_hours, max(h) AS longest_hours
FROM hours GROUP BY ALL

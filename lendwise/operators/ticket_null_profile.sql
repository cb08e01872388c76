-- NULL count per column of support_tickets.
SELECT CAST(sum(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_ticket_id, CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_user_id, CAST(sum(CASE WHEN issue IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_issue, CAST(sum(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_status, CAST(sum(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_created_at
FROM support_tickets

-- Accounts linked by equal normalised email or phone, transitively.
WITH RECURSIVE e AS (
    SELECT user_id, 'e:' || lower(trim(email)) AS c FROM users WHERE lower(trim(email)) LIKE '%@%'
    UNION
    SELECT user_id, 'p:' || ph FROM (
        SELECT user_id, CASE WHEN starts_with(d, '001') THEN substr(d, 4)
                             WHEN length(d) = 11 AND starts_with(d, '1') THEN substr(d, 2) ELSE d END AS ph
        FROM (SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM users))
    WHERE length(ph) = 10),
reach(u, v) AS (
    SELECT user_id, user_id FROM e
    UNION
    SELECT reach.u, e2.user_id FROM reach JOIN e e1 ON e1.user_id = reach.v JOIN e e2 ON e2.c = e1.c),
lab AS (SELECT u AS user_id, min(v) AS cluster_id FROM reach GROUP BY u),
sz AS (SELECT cluster_id, count(*) AS cluster_size FROM lab GROUP BY cluster_id)
SELECT lab.user_id, lab.cluster_id, sz.cluster_size FROM lab JOIN sz ON sz.cluster_id = lab.cluster_id
WHERE sz.cluster_size >= 2

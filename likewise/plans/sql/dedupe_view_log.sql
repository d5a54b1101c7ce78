SELECT view_id, user_id, item_id, started_at, received_at, watch_seconds, device
FROM (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY received_at) AS rn FROM view_log)
WHERE rn = 1

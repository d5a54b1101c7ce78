WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY received_at) AS rn FROM view_log)
  WHERE rn = 1
), counted AS (
  SELECT item_id, date_trunc('hour', started_at) AS window_start, user_id, view_id, watch_seconds
  FROM first WHERE started_at IS NOT NULL AND received_at <= started_at + INTERVAL 7 DAYS
)
SELECT item_id, window_start, count(DISTINCT view_id) AS n_views, count(DISTINCT user_id) AS n_viewers,
       sum(watch_seconds)::BIGINT AS watch_seconds_sum
FROM counted GROUP BY item_id, window_start

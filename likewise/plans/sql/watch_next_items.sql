WITH first AS (SELECT session_id, user_id, item_id, min(played_at) AS started FROM playback_stretches
               WHERE played_at IS NOT NULL GROUP BY session_id, user_id, item_id),
steps AS (SELECT item_id, lead(item_id) OVER (PARTITION BY session_id, user_id ORDER BY started, item_id) AS next_item_id FROM first),
counts AS (SELECT item_id, next_item_id, count(*) AS n_sessions FROM steps WHERE next_item_id IS NOT NULL GROUP BY item_id, next_item_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n_sessions DESC, next_item_id)::INT AS rank, next_item_id, n_sessions,
       n_sessions / sum(n_sessions) OVER (PARTITION BY item_id)::DOUBLE AS share
FROM counts QUALIFY rank <= 10

SELECT item_id, list(DISTINCT user_id ORDER BY user_id) AS users, count(DISTINCT user_id) AS n_users
FROM video_ratings GROUP BY item_id

SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM video_ratings)) AS n_cells,
       count(*) AS n_rows, max(user_id) + 1 AS max_user_id_plus_one
FROM video_ratings

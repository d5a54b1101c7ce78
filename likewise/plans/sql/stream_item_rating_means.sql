SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM video_ratings WHERE rating IS NOT NULL GROUP BY item_id

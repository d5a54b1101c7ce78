WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
cells AS (SELECT user_id, item_id, avg(rating) AS r FROM train GROUP BY user_id, item_id),
loo AS (
  SELECT c.user_id, c.item_id, c.r,
         CASE WHEN u.c > 1 THEN (u.s - c.r) / (u.c - 1) END AS loo_mean
  FROM cells c JOIN (SELECT user_id, sum(r) AS s, count(*) AS c FROM cells GROUP BY user_id) u USING (user_id)
)
SELECT user_id, item_id, r AS rating, loo_mean FROM loo

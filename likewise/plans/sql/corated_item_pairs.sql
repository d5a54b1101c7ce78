WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
c AS (SELECT DISTINCT user_id, item_id FROM train)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_common
FROM c x JOIN c y ON x.user_id = y.user_id AND x.item_id < y.item_id
GROUP BY 1, 2 HAVING count(*) >= 2

WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
)
SELECT user_id, item_id, rating FROM train

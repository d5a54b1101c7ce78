WITH p AS (
WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
imean AS (SELECT item_id, avg(rating) AS m, count(*) AS n_rows FROM train GROUP BY item_id)
SELECT h.user_id, h.item_id, h.rating, i.m AS prediction FROM holdout_ratings h LEFT JOIN imean i USING (item_id)
)
SELECT count(*) AS n_test, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       count(*) FILTER (WHERE abs(rating - prediction) >= 0 AND abs(rating - prediction) < 1) AS err_0_1,
       count(*) FILTER (WHERE abs(rating - prediction) >= 1 AND abs(rating - prediction) < 2) AS err_1_2,
       count(*) FILTER (WHERE abs(rating - prediction) >= 2 AND abs(rating - prediction) < 3) AS err_2_3,
       count(*) FILTER (WHERE abs(rating - prediction) >= 3 AND abs(rating - prediction) < 4) AS err_3_4,
       count(*) FILTER (WHERE abs(rating - prediction) >= 4) AS err_4_up
FROM p

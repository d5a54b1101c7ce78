WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
cells AS (SELECT user_id, item_id, avg(rating) AS r FROM train GROUP BY user_id, item_id),
iw AS (
  SELECT item_a, item_b, n AS n_common,
         greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) AS weight
  FROM (
    SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n,
           sum(x.r) AS sx, sum(y.r) AS sy, sum(x.r * x.r) AS sxx, sum(y.r * y.r) AS syy, sum(x.r * y.r) AS sxy
    FROM cells x JOIN cells y ON x.user_id = y.user_id AND x.item_id < y.item_id
    GROUP BY x.item_id, y.item_id
  ) s
  WHERE n >= 2
    AND n * sxx - sx * sx > 1e-12 * n * sxx
    AND n * syy - sy * sy > 1e-12 * n * syy
)
SELECT item_a, item_b, n_common, weight FROM iw

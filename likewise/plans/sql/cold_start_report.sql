WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
tu AS (SELECT DISTINCT user_id FROM train), ti AS (SELECT DISTINCT item_id FROM train),
f AS (SELECT h.*, h.user_id NOT IN (SELECT user_id FROM tu) AS cu, h.item_id NOT IN (SELECT item_id FROM ti) AS ci
      FROM holdout_ratings h)
SELECT count(*) AS n_test, count(*) FILTER (WHERE cu) AS n_cold_user, count(*) FILTER (WHERE ci) AS n_cold_item,
       count(*) FILTER (WHERE cu AND ci) AS n_cold_both, count(*) FILTER (WHERE NOT cu AND NOT ci) AS n_warm
FROM f

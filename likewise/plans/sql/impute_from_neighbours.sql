WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
cells AS (SELECT user_id, item_id, avg(rating) AS r FROM train GROUP BY user_id, item_id),
uw AS (
  SELECT user_a, user_b, n AS n_common,
         greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) AS weight
  FROM (
    SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n,
           sum(x.r) AS sx, sum(y.r) AS sy, sum(x.r * x.r) AS sxx, sum(y.r * y.r) AS syy, sum(x.r * y.r) AS sxy
    FROM cells x JOIN cells y ON x.item_id = y.item_id AND x.user_id < y.user_id
    GROUP BY x.user_id, y.user_id
  ) s
  WHERE n >= 6
    AND n * sxx - sx * sx > 1e-12 * n * sxx
    AND n * syy - sy * sy > 1e-12 * n * syy
),
strong AS (SELECT user_a AS user_id, user_b AS donor_id, weight FROM uw WHERE weight > 0.9
           UNION ALL SELECT user_b, user_a, weight FROM uw WHERE weight > 0.9),
offered AS (
  SELECT s.user_id, c.item_id, c.r AS rating, s.donor_id, s.weight
  FROM strong s JOIN cells c ON c.user_id = s.donor_id
  WHERE NOT EXISTS (SELECT 1 FROM cells o WHERE o.user_id = s.user_id AND o.item_id = c.item_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY weight DESC, donor_id) AS rn FROM offered)
SELECT user_id, item_id, rating, donor_id, weight FROM ranked WHERE rn = 1

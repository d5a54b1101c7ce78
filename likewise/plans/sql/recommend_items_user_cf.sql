WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
cells AS (SELECT user_id, item_id, avg(rating) AS r FROM train GROUP BY user_id, item_id),
umean AS (SELECT user_id, avg(rating) AS m, count(*) AS n_rows FROM train GROUP BY user_id),
loo AS (
  SELECT c.user_id, c.item_id, c.r,
         CASE WHEN u.c > 1 THEN (u.s - c.r) / (u.c - 1) END AS loo_mean
  FROM cells c JOIN (SELECT user_id, sum(r) AS s, count(*) AS c FROM cells GROUP BY user_id) u USING (user_id)
),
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
edges AS (SELECT user_a AS u, user_b AS v, weight AS w FROM uw WHERE weight <> 0
          UNION ALL SELECT user_b, user_a, weight FROM uw WHERE weight <> 0),
nb AS (
  SELECT g.u AS user_id, l.item_id, g.w, l.r - l.loo_mean AS d
  FROM edges g JOIN loo l ON l.user_id = g.v AND l.loo_mean IS NOT NULL
  WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.user_id = g.u AND c.item_id = l.item_id)
),
a AS (SELECT user_id, item_id, sum(w * d) AS num, sum(abs(w)) AS den FROM nb GROUP BY 1, 2),
est AS (SELECT a.user_id, a.item_id, e.m, round(e.m + a.num / a.den, 9) AS x FROM a JOIN umean e USING (user_id)),
scored AS (SELECT user_id, item_id, CASE WHEN x > 5 THEN x - m / 2 WHEN x < 0 THEN x + m / 2 ELSE x END AS score FROM est),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rk FROM scored)
SELECT user_id, rk::INTEGER AS rank, item_id, score FROM ranked WHERE rk <= 10

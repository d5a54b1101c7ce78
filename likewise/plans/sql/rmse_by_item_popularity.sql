WITH p AS (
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
targets AS (SELECT DISTINCT user_id, item_id FROM holdout_ratings),
nb AS (
  SELECT t.user_id, t.item_id, g.v, g.w, l.r - l.loo_mean AS d
  FROM targets t
  JOIN loo l ON l.item_id = t.item_id AND l.loo_mean IS NOT NULL
  JOIN edges g ON g.u = t.user_id AND g.v = l.user_id
),
a AS (SELECT user_id, item_id, sum(w * d) AS num, sum(abs(w)) AS den, count(*) AS n_nb,
             arg_max(sign(w) * d, v) AS last_d
      FROM nb GROUP BY user_id, item_id),
est AS (
  SELECT t.user_id, t.item_id, e.m, a.n_nb, round(e.m + a.num / a.den, 9) AS x
  FROM targets t LEFT JOIN a USING (user_id, item_id) LEFT JOIN umean e USING (user_id)
)
SELECT h.user_id, h.item_id, h.rating,
       CASE WHEN est.n_nb IS NULL THEN est.m ELSE CASE WHEN est.x > 5 THEN est.x - est.m / 2 WHEN est.x < 0 THEN est.x + est.m / 2 ELSE est.x END END AS prediction
FROM holdout_ratings h JOIN est USING (user_id, item_id)
),
train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
cnt AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id),
b AS (
  SELECT p.rating, p.prediction,
         CASE WHEN c.n IS NULL THEN '0' WHEN c.n < 10 THEN '1-9' WHEN c.n < 100 THEN '10-99'
              WHEN c.n < 1000 THEN '100-999' ELSE '1000+' END AS bucket
  FROM p LEFT JOIN cnt c USING (item_id)
)
SELECT bucket, count(*) AS n_rows, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM b GROUP BY bucket

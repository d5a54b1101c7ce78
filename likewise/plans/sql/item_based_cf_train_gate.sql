WITH train AS (
  SELECT v.user_id, v.item_id, v.rating
  FROM video_ratings v
  WHERE v.rating IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM holdout_ratings h
                    WHERE h.user_id = v.user_id AND h.item_id = v.item_id AND h.rating = v.rating)
),
cells AS (SELECT user_id, item_id, avg(rating) AS r FROM train GROUP BY user_id, item_id),
imean AS (SELECT item_id, avg(rating) AS m, count(*) AS n_rows FROM train GROUP BY item_id),
tinter AS (SELECT DISTINCT item_id, user_id FROM train),
tsizes AS (SELECT item_id, count(*) AS n FROM tinter GROUP BY item_id),
gate AS (
  SELECT c.id_a AS item_a, c.id_b AS item_b
  FROM (SELECT a.item_id AS id_a, b.item_id AS id_b, count(*) AS n_common
        FROM tinter a JOIN tinter b ON a.user_id = b.user_id AND a.item_id < b.item_id
        GROUP BY 1, 2) c
  JOIN tsizes sa ON sa.item_id = c.id_a JOIN tsizes sb ON sb.item_id = c.id_b
  WHERE c.n_common / (sa.n + sb.n - c.n_common) >= 0.5
),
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
),
iwg AS (SELECT iw.* FROM iw JOIN gate USING (item_a, item_b)),
edges AS (SELECT item_a AS i, item_b AS j, weight AS w FROM iwg WHERE weight <> 0
          UNION ALL SELECT item_b, item_a, weight FROM iwg WHERE weight <> 0),
targets AS (SELECT DISTINCT user_id, item_id FROM holdout_ratings),
nb AS (
  SELECT t.user_id, t.item_id, g.j, g.w, c.r
  FROM targets t JOIN cells c ON c.user_id = t.user_id
  JOIN edges g ON g.i = t.item_id AND g.j = c.item_id
),
a AS (SELECT user_id, item_id, sum(w * r) AS num, sum(abs(w)) AS den, count(*) AS n_nb
      FROM nb GROUP BY user_id, item_id),
est AS (
  SELECT t.user_id, t.item_id, e.m, a.n_nb, round(a.num / a.den, 9) AS x
  FROM targets t LEFT JOIN a USING (user_id, item_id) LEFT JOIN imean e USING (item_id)
)
SELECT h.user_id, h.item_id, h.rating,
       CASE WHEN est.n_nb IS NULL THEN est.m ELSE CASE WHEN est.x > 5 THEN est.x - est.m / 2 WHEN est.x < 0 THEN est.x + est.m / 2 ELSE est.x END END AS prediction
FROM holdout_ratings h JOIN est USING (user_id, item_id)

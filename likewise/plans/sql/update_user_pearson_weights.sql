WITH parsed AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS f
  FROM rating_lines
),
classed AS (
  SELECT *,
    CASE WHEN len(f) >= 1 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i,
    CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN nullif(nullif(TRY_CAST(f[3] AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) END AS rt,
    CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS secs
  FROM parsed
),
kinds AS (
  SELECT *,
    CASE WHEN contains(line, 'userID') THEN 'header'
         WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
         WHEN len(f) >= 3 AND u IS NOT NULL AND i IS NOT NULL AND rt IS NOT NULL THEN 'valid'
         ELSE 'rejected' END AS kind,
    CASE WHEN len(f) < 3 THEN 'missing_field' WHEN u IS NULL THEN 'bad_user_id'
         WHEN i IS NULL THEN 'bad_item_id' WHEN rt IS NULL THEN 'bad_rating' END AS reason
  FROM classed
),
cand AS (
  SELECT user_id, item_id, rating, rated_at, 'table' AS source, NULL::VARCHAR AS file_name,
         NULL::BIGINT AS line_no, loaded_at
  FROM video_ratings WHERE rating IS NOT NULL
  UNION ALL
  SELECT u, i, rt, CASE WHEN secs BETWEEN -9223372036854 AND 9223372036854 THEN to_timestamp(secs)::TIMESTAMP END,
         'delivery', file_name, line_no, NULL::TIMESTAMP
  FROM kinds WHERE kind = 'valid'
),
fit AS (SELECT * FROM cand WHERE rating BETWEEN 1 AND 5),
old AS (SELECT * FROM fit WHERE source = 'table' QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at IS NOT NULL DESC, rated_at DESC NULLS LAST, (source = 'delivery') DESC,
             file_name DESC NULLS LAST, line_no DESC NULLS LAST, loaded_at DESC NULLS LAST, rating DESC) = 1),
new AS (SELECT * FROM fit QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at IS NOT NULL DESC, rated_at DESC NULLS LAST, (source = 'delivery') DESC,
             file_name DESC NULLS LAST, line_no DESC NULLS LAST, loaded_at DESC NULLS LAST, rating DESC) = 1),
old_sums AS (
  SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n, sum(x.rating) AS sx, sum(y.rating) AS sy, sum(x.rating * x.rating) AS sxx,
         sum(y.rating * y.rating) AS syy, sum(x.rating * y.rating) AS sxy
  FROM old x JOIN old y ON x.item_id = y.item_id AND x.user_id < y.user_id GROUP BY x.user_id, y.user_id HAVING count(*) >= 6
),
old_weights AS (
  SELECT user_a, user_b, n, CASE WHEN n * sxx - sx * sx > 1e-12 * n * sxx AND n * syy - sy * sy > 1e-12 * n * syy
    THEN greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) END AS w
  FROM old_sums
),
new_sums AS (
  SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n, sum(x.rating) AS sx, sum(y.rating) AS sy, sum(x.rating * x.rating) AS sxx,
         sum(y.rating * y.rating) AS syy, sum(x.rating * y.rating) AS sxy
  FROM new x JOIN new y ON x.item_id = y.item_id AND x.user_id < y.user_id GROUP BY x.user_id, y.user_id HAVING count(*) >= 6
),
new_weights AS (
  SELECT user_a, user_b, n, CASE WHEN n * sxx - sx * sx > 1e-12 * n * sxx AND n * syy - sy * sy > 1e-12 * n * syy
    THEN greatest(-1.0, least(1.0, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))) END AS w
  FROM new_sums
)
SELECT user_a, user_b, b.n AS n_common, a.w AS old_weight, b.w AS weight
FROM new_weights b LEFT JOIN old_weights a USING (user_a, user_b) WHERE a.w IS NOT NULL OR b.w IS NOT NULL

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
raters AS (
  SELECT item_id, user_id, min(day) AS day FROM (
    SELECT item_id, user_id, DATE '0001-01-01' AS day FROM video_ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT i, u, coalesce(CASE WHEN secs BETWEEN -9223372036854 AND 9223372036854 THEN to_timestamp(secs)::TIMESTAMP::DATE END, DATE '0001-01-01')
    FROM kinds WHERE kind = 'valid') GROUP BY item_id, user_id
),
sizes AS (SELECT item_id, count(*) AS n FROM raters GROUP BY item_id),
shared AS (SELECT a.item_id AS id_a, b.item_id AS id_b, greatest(a.day, b.day) AS day FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.item_id < b.item_id),
pairs AS (SELECT id_a, id_b, count(*) / (any_value(x.n) + any_value(y.n) - count(*))::DOUBLE AS similarity
          FROM shared JOIN sizes x ON x.item_id = id_a JOIN sizes y ON y.item_id = id_b GROUP BY id_a, id_b HAVING similarity >= 0.5),
days AS (SELECT DISTINCT id_a, id_b, day FROM pairs JOIN raters ON item_id = id_a OR item_id = id_b),
state AS (
  SELECT id_a, id_b, day,
         (SELECT count(*) FROM shared s WHERE s.id_a = d.id_a AND s.id_b = d.id_b AND s.day <= d.day) AS c,
         (SELECT count(*) FROM raters r WHERE (r.item_id = d.id_a OR r.item_id = d.id_b) AND r.day <= d.day) AS n
  FROM days d
),
turns AS (SELECT *, c / (n - c)::DOUBLE >= 0.5 AS alike, lag(c / (n - c)::DOUBLE >= 0.5, 1, false) OVER (PARTITION BY id_a, id_b ORDER BY day) AS alike_before FROM state)
SELECT id_a, id_b, similarity, nullif(max(day), DATE '0001-01-01') AS similar_since
FROM turns JOIN pairs USING (id_a, id_b) WHERE alike AND NOT alike_before GROUP BY id_a, id_b, similarity

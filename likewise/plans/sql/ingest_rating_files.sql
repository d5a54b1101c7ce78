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
)
SELECT file_name, line_no, u AS user_id, i AS item_id, rt AS rating,
       CASE WHEN secs BETWEEN -9223372036854 AND 9223372036854 THEN to_timestamp(secs)::TIMESTAMP END AS rated_at
FROM kinds WHERE kind = 'valid'

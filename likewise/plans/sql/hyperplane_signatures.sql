WITH coef AS (
  SELECT k, 1 + ('0x' || substr(md5('5:a:' || k::VARCHAR), 1, 8))::BIGINT % 2147483646 AS a, ('0x' || substr(md5('5:b:' || k::VARCHAR), 1, 8))::BIGINT % 2147483647 AS b
  FROM range(20) t(k)
),
xs AS (SELECT DISTINCT item_id, ('0x' || substr(md5(user_id::VARCHAR), 1, 8))::BIGINT % 2147483647 AS x FROM video_ratings),
s AS (SELECT item_id, k, sum(((a * x + b) % 2147483647) % 2001 - 1000) AS p FROM xs, coef GROUP BY item_id, k)
SELECT item_id, list(CASE WHEN p > 0 THEN 1 ELSE 0 END ORDER BY k) AS bits FROM s GROUP BY item_id

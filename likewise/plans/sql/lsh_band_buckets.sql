WITH coef AS (
  SELECT k, 1 + ('0x' || substr(md5('5:a:' || k::VARCHAR), 1, 8))::BIGINT % 2147483646 AS a, ('0x' || substr(md5('5:b:' || k::VARCHAR), 1, 8))::BIGINT % 2147483647 AS b
  FROM range(300) t(k)
),
xs AS (SELECT DISTINCT item_id, ('0x' || substr(md5(user_id::VARCHAR), 1, 8))::BIGINT % 2147483647 AS x FROM video_ratings),
h AS (SELECT item_id, k, min((a * x + b) % 2147483647) AS v FROM xs, coef GROUP BY item_id, k)
SELECT item_id, (k // 3)::INTEGER AS band, list(v ORDER BY k) AS bucket FROM h GROUP BY item_id, k // 3

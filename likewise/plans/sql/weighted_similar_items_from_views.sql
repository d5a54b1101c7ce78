WITH views AS (SELECT * FROM view_log QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY received_at) = 1),
w AS (SELECT item_id, user_id, sum(watch_seconds) AS w FROM views WHERE watch_seconds > 0 GROUP BY item_id, user_id),
t AS (SELECT item_id, sum(w) AS total FROM w GROUP BY item_id),
shared AS (SELECT a.item_id AS id_a, b.item_id AS id_b, sum(least(a.w, b.w)) AS s FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id < b.item_id
           GROUP BY a.item_id, b.item_id)
SELECT id_a, id_b, s::DOUBLE / (x.total + y.total - s)::DOUBLE AS similarity
FROM shared JOIN t x ON x.item_id = id_a JOIN t y ON y.item_id = id_b
WHERE s::DOUBLE / (x.total + y.total - s)::DOUBLE >= 0.5

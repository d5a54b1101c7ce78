WITH inter AS (SELECT DISTINCT item_id, user_id FROM video_ratings),
sizes AS (SELECT item_id, count(*) AS n FROM inter GROUP BY item_id),
cooc AS (
  SELECT a.item_id AS id_a, b.item_id AS id_b, count(*) AS n_common
  FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY a.item_id, b.item_id
)
SELECT c.id_a, c.id_b, c.n_common, c.n_common / (a.n + b.n - c.n_common) AS similarity
FROM cooc c JOIN sizes a ON a.item_id = c.id_a JOIN sizes b ON b.item_id = c.id_b
WHERE c.n_common / (a.n + b.n - c.n_common) >= 0.5

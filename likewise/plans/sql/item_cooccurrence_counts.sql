WITH inter AS (SELECT DISTINCT item_id, user_id FROM video_ratings),
cooc AS (
  SELECT a.item_id AS id_a, b.item_id AS id_b, count(*) AS n_common
  FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY a.item_id, b.item_id
)
SELECT id_a, id_b, n_common FROM cooc

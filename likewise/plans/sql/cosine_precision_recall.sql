WITH found AS (
SELECT id_a, id_b FROM (WITH inter AS (SELECT DISTINCT item_id, user_id FROM video_ratings),
sizes AS (SELECT item_id, count(*) AS n FROM inter GROUP BY item_id),
cooc AS (
  SELECT a.item_id AS id_a, b.item_id AS id_b, count(*) AS n_common
  FROM inter a JOIN inter b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY a.item_id, b.item_id
)
SELECT c.id_a, c.id_b, c.n_common, c.n_common / sqrt(a.n * b.n) AS similarity
FROM cooc c JOIN sizes a ON a.item_id = c.id_a JOIN sizes b ON b.item_id = c.id_b
WHERE c.n_common / sqrt(a.n * b.n) >= 0.5
) q
),
truth AS (SELECT DISTINCT least(item_a, item_b) AS id_a, greatest(item_a, item_b) AS id_b
          FROM curated_pairs WHERE item_a <> item_b),
counts AS (
  SELECT (SELECT count(*) FROM found) AS n_found, (SELECT count(*) FROM truth) AS n_truth,
         (SELECT count(*) FROM found JOIN truth USING (id_a, id_b)) AS true_positives
)
SELECT n_found, n_truth, true_positives,
       CASE WHEN n_found > 0 THEN true_positives / n_found END AS precision,
       CASE WHEN n_truth > 0 THEN true_positives / n_truth END AS recall
FROM counts

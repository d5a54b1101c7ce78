WITH r AS (SELECT DISTINCT item_id, user_id FROM video_ratings),
n AS (SELECT item_id, count(*) AS n FROM r GROUP BY item_id),
t AS (SELECT DISTINCT least(item_a, item_b) AS id_a, greatest(item_a, item_b) AS id_b
      FROM curated_pairs WHERE item_a <> item_b),
c AS (SELECT id_a, id_b, count(*) AS c FROM t JOIN r x ON x.item_id = id_a
      JOIN r y ON y.item_id = id_b AND y.user_id = x.user_id GROUP BY id_a, id_b),
s AS (SELECT t.id_a, t.id_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, coalesce(c.c, 0) AS n_common
      FROM t LEFT JOIN n a ON a.item_id = t.id_a LEFT JOIN n b ON b.item_id = t.id_b
      LEFT JOIN c ON c.id_a = t.id_a AND c.id_b = t.id_b)
SELECT *, n_common / nullif(n_a + n_b - n_common, 0)::double AS jaccard,
       n_common / nullif(sqrt(n_a::double * n_b), 0) AS cosine FROM s

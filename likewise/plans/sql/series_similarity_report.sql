WITH inter AS (SELECT DISTINCT item_id, user_id FROM video_ratings),
sizes AS (SELECT item_id, count(*) AS n FROM inter GROUP BY item_id),
eps AS (SELECT item_id, series_id FROM titles WHERE series_id IS NOT NULL),
rated AS (SELECT e.series_id, e.item_id, s.n FROM eps e JOIN sizes s USING (item_id)),
pairs AS (SELECT a.series_id, a.item_id AS id_a, b.item_id AS id_b, a.n AS na, b.n AS nb
          FROM rated a JOIN rated b ON a.series_id = b.series_id AND a.item_id < b.item_id),
shared AS (SELECT p.series_id, p.id_a, p.id_b, p.na, p.nb,
                  (SELECT count(*) FROM inter x JOIN inter y ON x.user_id = y.user_id
                   WHERE x.item_id = p.id_a AND y.item_id = p.id_b) AS c
           FROM pairs p),
stats AS (SELECT series_id, count(*) AS n_pairs, avg(c / (na + nb - c)) AS mean_jaccard,
                 count(*) FILTER (WHERE c / (na + nb - c) >= 0.5) AS n_pairs_05
          FROM shared GROUP BY series_id)
SELECT e.series_id, count(*) AS n_episodes,
       (SELECT count(*) FROM rated r WHERE r.series_id = e.series_id) AS n_rated,
       coalesce(any_value(s.n_pairs), 0) AS n_pairs, any_value(s.mean_jaccard) AS mean_jaccard,
       coalesce(any_value(s.n_pairs_05), 0) AS n_pairs_05
FROM eps e LEFT JOIN stats s USING (series_id)
GROUP BY e.series_id

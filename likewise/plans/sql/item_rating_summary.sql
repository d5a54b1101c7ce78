WITH r AS (
  SELECT item_id, count(*) AS n_rows, count(rating) AS n_rated, count(DISTINCT user_id) AS n_raters,
         avg(rating) AS mean_rating
  FROM video_ratings GROUP BY item_id
), v AS (SELECT item_id, count(DISTINCT view_id) AS n_views FROM view_log GROUP BY item_id)
SELECT r.item_id, r.n_rows, r.n_rated, r.n_raters, r.mean_rating, coalesce(v.n_views, 0) AS n_views, t.title
FROM r LEFT JOIN v USING (item_id) LEFT JOIN titles t USING (item_id)

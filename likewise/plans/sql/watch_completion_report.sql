-- Every second that a viewer saw, one row each: slow, but beyond doubt.
WITH t AS (SELECT item_id, title, runtime_min::BIGINT * 60 AS length FROM titles WHERE runtime_min > 0),
seen AS (SELECT DISTINCT item_id, user_id, unnest(range(greatest(from_second, 0)::BIGINT, least(to_second, length))) AS second
         FROM playback_stretches JOIN t USING (item_id) WHERE to_second IS NOT NULL),
viewers AS (SELECT item_id, user_id, count(*) AS seconds FROM seen GROUP BY item_id, user_id)
SELECT item_id, title, count(*) AS n_viewers, count_if(seconds * 10 >= length * 9)::BIGINT AS n_finished,
       avg(seconds / length::DOUBLE) AS mean_share
FROM viewers JOIN t USING (item_id) GROUP BY item_id, title

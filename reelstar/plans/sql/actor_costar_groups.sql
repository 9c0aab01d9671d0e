WITH RECURSIVE fa AS (SELECT DISTINCT fa.film_id, fa.actor_id FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id),
e AS (SELECT DISTINCT x.actor_id AS a, y.actor_id AS b FROM fa x JOIN fa y ON x.film_id = y.film_id),
reach(a, b) AS (SELECT actor_id, actor_id FROM actor UNION SELECT reach.a, e.b FROM reach JOIN e ON e.a = reach.b),
g AS (SELECT a AS actor_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT actor_id, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM g

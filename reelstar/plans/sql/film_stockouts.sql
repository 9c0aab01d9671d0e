WITH cur AS (SELECT * FROM rental WHERE rental_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
far AS (SELECT TIMESTAMP '9999-12-31' AS never),
outs AS (SELECT i.store_id, i.film_id, r.inventory_id, r.rental_date AS a, coalesce(r.return_date,
    (SELECT min(n.rental_date) FROM cur n WHERE n.inventory_id = r.inventory_id AND n.rental_date > r.rental_date), never) AS b
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id, far),
-- A store's stock of a film can only run out or come back at a moment when a copy leaves or returns.
moments AS (SELECT store_id, film_id, a AS t FROM outs WHERE b > a UNION SELECT store_id, film_id, b FROM outs WHERE b > a),
held AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
state AS (SELECT m.store_id, m.film_id, m.t, h.copies, h.copies =
    (SELECT count(DISTINCT o.inventory_id) FROM outs o WHERE o.store_id = m.store_id AND o.film_id = m.film_id AND o.a <= m.t AND m.t < o.b) AS none_left
  FROM moments m JOIN held h ON h.store_id = m.store_id AND h.film_id = m.film_id),
turns AS (SELECT * FROM state QUALIFY none_left IS DISTINCT FROM lag(none_left) OVER (PARTITION BY store_id, film_id ORDER BY t)),
spans AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS until FROM turns)
SELECT store_id, film_id, copies, t AS out_from, CASE WHEN until < never THEN until END AS out_until FROM spans, far WHERE none_left

WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
fv AS (SELECT i.inventory_id, i.film_id FROM inventory i JOIN film f ON f.film_id = i.film_id),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id),
fav AS (SELECT DISTINCT fa.film_id, fa.actor_id FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id),
x AS (SELECT DISTINCT fav.actor_id, fcv.category_id, cal.id AS id_tempo, r.rental_id
  FROM cur r JOIN fv ON fv.inventory_id = r.inventory_id JOIN fav ON fav.film_id = fv.film_id
  JOIN fcv ON fcv.film_id = fv.film_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date))
SELECT x.actor_id AS id_ator, x.category_id AS id_categoria, x.id_tempo, CAST(count(*) AS BIGINT) AS qty, CAST(sum(rp.v) AS DECIMAL(18,2)) AS valor_total
FROM x LEFT JOIN rp ON rp.rental_id = x.rental_id GROUP BY 1, 2, 3

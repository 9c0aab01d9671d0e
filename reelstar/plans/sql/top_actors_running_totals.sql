WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
fv AS (SELECT i.inventory_id, i.film_id FROM inventory i JOIN film f ON f.film_id = i.film_id),
fav AS (SELECT DISTINCT fa.film_id, fa.actor_id FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id),
am AS (SELECT fav.actor_id, cal.id, cal.ano, cal.mes, count(DISTINCT r.rental_id) AS m
  FROM cur r JOIN fv ON fv.inventory_id = r.inventory_id JOIN fav ON fav.film_id = fv.film_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) GROUP BY 1, 2, 3, 4),
rk AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY m DESC, actor_id) AS rank,
  sum(m) OVER (PARTITION BY actor_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM am)
SELECT ano, mes, CAST(rank AS INTEGER) AS rank, actor_id, CAST(m AS BIGINT) AS rentals, CAST(running AS BIGINT) AS running_rentals,
 CAST(running AS DOUBLE) / id AS avg_monthly FROM rk WHERE rank <= 10

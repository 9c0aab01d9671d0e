WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
fv AS (SELECT i.inventory_id, i.film_id FROM inventory i JOIN film f ON f.film_id = i.film_id),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT fv.film_id AS id_filme, fcv.category_id AS id_categoria, cal.id AS id_tempo, CAST(count(*) AS BIGINT) AS qty
FROM cur r JOIN fv ON fv.inventory_id = r.inventory_id JOIN fcv ON fcv.film_id = fv.film_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date)
GROUP BY 1, 2, 3

WITH g AS (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental))
SELECT i.film_id AS id_filme, cal.id AS id_tempo, CAST(count(*) AS BIGINT) AS qty
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) GROUP BY 1, 2),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental))
SELECT f.title AS filme, g.qty, cal.mes, cal.ano
FROM g JOIN film f ON f.film_id = g.id_filme JOIN cal ON cal.id = g.id_tempo

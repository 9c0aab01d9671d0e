WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
cr AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
SELECT r.customer_id AS id_cliente, a.city_id AS id_localizacao, cal.id AS id_tempo, CAST(count(*) AS BIGINT) AS qty
FROM cur r JOIN cr ON cr.customer_id = r.customer_id JOIN address a ON a.address_id = cr.address_id
JOIN city c ON c.city_id = a.city_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) GROUP BY 1, 2, 3

SELECT 'fact_film_category_month' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
fv AS (SELECT i.inventory_id, i.film_id FROM inventory i JOIN film f ON f.film_id = i.film_id),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT fv.film_id AS id_filme, fcv.category_id AS id_categoria, cal.id AS id_tempo, CAST(count(*) AS BIGINT) AS qty
FROM cur r JOIN fv ON fv.inventory_id = r.inventory_id JOIN fcv ON fcv.film_id = fv.film_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date)
GROUP BY 1, 2, 3) t0 UNION ALL
SELECT 'fact_month' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
pr AS (SELECT r.rental_id, r.rental_date, p.amount FROM cur r LEFT JOIN pay p ON p.rental_id = r.rental_id)
SELECT cal.id AS id_tempo, CAST(count(pr.rental_id) AS BIGINT) AS qty, CAST(coalesce(sum(pr.amount), 0) AS DECIMAL(18,2)) AS valor_total
FROM cal LEFT JOIN pr ON cal.ano = year(pr.rental_date) AND cal.mes = month(pr.rental_date) GROUP BY cal.id) t1 UNION ALL
SELECT 'fact_actor_category_month' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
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
FROM x LEFT JOIN rp ON rp.rental_id = x.rental_id GROUP BY 1, 2, 3) t2 UNION ALL
SELECT 'fact_film_month' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental))
SELECT i.film_id AS id_filme, cal.id AS id_tempo, CAST(count(*) AS BIGINT) AS qty
FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) GROUP BY 1, 2) t3 UNION ALL
SELECT 'fact_film_category_location' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
fv AS (SELECT i.inventory_id, i.film_id FROM inventory i JOIN film f ON f.film_id = i.film_id),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT fv.film_id AS id_filme, fcv.category_id AS id_categoria, s.staff_id AS id_localizacao, CAST(count(*) AS BIGINT) AS qty
FROM cur r LEFT JOIN fv ON fv.inventory_id = r.inventory_id LEFT JOIN fcv ON fcv.film_id = fv.film_id
LEFT JOIN staff s ON s.staff_id = r.staff_id GROUP BY 1, 2, 3) t4 UNION ALL
SELECT 'fact_customer_location_month' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
cr AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
SELECT r.customer_id AS id_cliente, a.city_id AS id_localizacao, cal.id AS id_tempo, CAST(count(*) AS BIGINT) AS qty
FROM cur r JOIN cr ON cr.customer_id = r.customer_id JOIN address a ON a.address_id = cr.address_id
JOIN city c ON c.city_id = a.city_id JOIN cal ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) GROUP BY 1, 2, 3) t5 UNION ALL
SELECT 'fact_staff' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment)
SELECT r.staff_id AS id_funcionario, CAST(count(*) AS BIGINT) AS qty, CAST(sum(p.amount) AS DECIMAL(18,2)) AS valor_total
FROM cur r JOIN staff s ON s.staff_id = r.staff_id LEFT JOIN pay p ON p.rental_id = r.rental_id GROUP BY 1) t6 UNION ALL
SELECT 'fact_paid_unpaid' AS grain, CAST(2 * count(*) AS BIGINT) AS row_count FROM (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
pr AS (SELECT r.rental_id, p.amount FROM cur r LEFT JOIN pay p ON p.rental_id = r.rental_id),
unpaid AS (SELECT r.rental_id, r.inventory_id FROM cur r WHERE NOT EXISTS (SELECT 1 FROM pay p WHERE p.rental_id = r.rental_id))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM pr) AS qty,
 (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM pr) AS valor_total,
 (SELECT CAST(count(*) AS BIGINT) FROM unpaid) AS qtd_emprestimos_nao_pagos,
 (SELECT CAST(sum(f.rental_rate) AS DOUBLE) FROM unpaid u JOIN inventory i ON i.inventory_id = u.inventory_id JOIN film f ON f.film_id = i.film_id) AS valor_total_nao_pago) t7

WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id),
pr AS (SELECT cal.ano, cal.mes, r.rental_id, r.inventory_id, coalesce(rp.n, 0) AS n, rp.v
  FROM cal LEFT JOIN cur r ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) LEFT JOIN rp ON rp.rental_id = r.rental_id),
rate AS (SELECT i.inventory_id, f.rental_rate FROM inventory i JOIN film f ON f.film_id = i.film_id)
SELECT pr.ano, pr.mes, CAST(sum(CASE WHEN pr.rental_id IS NULL THEN 0 ELSE greatest(pr.n, 1) END) AS BIGINT) AS qty,
 CAST(sum(pr.v) AS DECIMAL(18,2)) AS valor_total,
 CAST(count(*) FILTER (WHERE pr.rental_id IS NOT NULL AND pr.n = 0) AS BIGINT) AS unpaid,
 CAST(sum(rate.rental_rate) FILTER (WHERE pr.rental_id IS NOT NULL AND pr.n = 0) AS DOUBLE) AS unpaid_value,
 CAST(sum(CASE WHEN pr.rental_id IS NULL THEN 0 ELSE greatest(pr.n, 1) END) - count(*) FILTER (WHERE pr.rental_id IS NOT NULL AND pr.n = 0) AS BIGINT) AS paid_rentals,
 CAST(sum(pr.v) AS DOUBLE) - CAST(sum(rate.rental_rate) FILTER (WHERE pr.rental_id IS NOT NULL AND pr.n = 0) AS DOUBLE) AS net_value
FROM pr LEFT JOIN rate ON rate.inventory_id = pr.inventory_id GROUP BY pr.ano, pr.mes

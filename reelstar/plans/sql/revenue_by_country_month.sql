WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id),
cr AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
cc AS (SELECT cr.customer_id, ci.country_id FROM cr JOIN address a ON a.address_id = cr.address_id JOIN city ci ON ci.city_id = a.city_id),
cn AS (SELECT country_id, max(country) AS country FROM city WHERE country IS NOT NULL GROUP BY 1)
SELECT cc.country_id, any_value(cn.country) AS country, CAST(year(r.rental_date) AS INTEGER) AS ano, CAST(month(r.rental_date) AS INTEGER) AS mes,
 CAST(count(*) AS BIGINT) AS rentals, CAST(sum(rp.v) AS DECIMAL(18,2)) AS revenue
FROM cur r LEFT JOIN cc ON cc.customer_id = r.customer_id LEFT JOIN cn ON cn.country_id = cc.country_id LEFT JOIN rp ON rp.rental_id = r.rental_id GROUP BY cc.country_id, 3, 4

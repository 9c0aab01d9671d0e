WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT f.film_id, CAST(coalesce(sum(rp.v), 0) AS DECIMAL(18,2)) AS revenue
FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id LEFT JOIN cur r ON r.inventory_id = i.inventory_id LEFT JOIN rp ON rp.rental_id = r.rental_id GROUP BY 1

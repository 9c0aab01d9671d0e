WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cp AS (SELECT customer_id, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT r.customer_id, CAST(count(*) AS BIGINT) AS rentals, CAST(count(DISTINCT i.film_id) AS BIGINT) AS films,
 CAST(any_value(cp.paid) AS DECIMAL(18,2)) AS paid, min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental
FROM cur r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN cp ON cp.customer_id = r.customer_id GROUP BY 1

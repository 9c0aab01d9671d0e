WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date,
 CAST(floor(epoch_us(TIMESTAMP '2025-12-31 00:00:00' - r.rental_date) / 86400000000.0) AS INTEGER) AS days_out, f.replacement_cost
FROM cur r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id WHERE r.return_date IS NULL

SELECT 'rental.inventory_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT inventory_id) AS BIGINT) AS orphan_values FROM rental WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL) UNION ALL
SELECT 'rental.customer_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_values FROM rental WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL) UNION ALL
SELECT 'rental.staff_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT staff_id) AS BIGINT) AS orphan_values FROM rental WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) UNION ALL
SELECT 'payment.rental_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT rental_id) AS BIGINT) AS orphan_values FROM payment WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL) UNION ALL
SELECT 'payment.customer_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS orphan_values FROM payment WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL) UNION ALL
SELECT 'payment.staff_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT staff_id) AS BIGINT) AS orphan_values FROM payment WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) UNION ALL
SELECT 'inventory.film_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT film_id) AS BIGINT) AS orphan_values FROM inventory WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) UNION ALL
SELECT 'film_category.film_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT film_id) AS BIGINT) AS orphan_values FROM film_category WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) UNION ALL
SELECT 'film_category.category_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT category_id) AS BIGINT) AS orphan_values FROM film_category WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL) UNION ALL
SELECT 'film_actor.film_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT film_id) AS BIGINT) AS orphan_values FROM film_actor WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) UNION ALL
SELECT 'film_actor.actor_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT actor_id) AS BIGINT) AS orphan_values FROM film_actor WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL) UNION ALL
SELECT 'renter.address_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT address_id) AS BIGINT) AS orphan_values FROM renter WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) UNION ALL
SELECT 'staff.address_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT address_id) AS BIGINT) AS orphan_values FROM staff WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) UNION ALL
SELECT 'address.city_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT city_id) AS BIGINT) AS orphan_values FROM address WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)

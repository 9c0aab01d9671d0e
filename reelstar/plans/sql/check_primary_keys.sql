SELECT 'rental' AS table_name, concat_ws('|', coalesce(CAST(rental_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM rental GROUP BY rental_id HAVING count(*) > 1 OR bool_or(rental_id IS NULL) UNION ALL
SELECT 'payment' AS table_name, concat_ws('|', coalesce(CAST(payment_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM payment GROUP BY payment_id HAVING count(*) > 1 OR bool_or(payment_id IS NULL) UNION ALL
SELECT 'inventory' AS table_name, concat_ws('|', coalesce(CAST(inventory_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM inventory GROUP BY inventory_id HAVING count(*) > 1 OR bool_or(inventory_id IS NULL) UNION ALL
SELECT 'film' AS table_name, concat_ws('|', coalesce(CAST(film_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM film GROUP BY film_id HAVING count(*) > 1 OR bool_or(film_id IS NULL) UNION ALL
SELECT 'category' AS table_name, concat_ws('|', coalesce(CAST(category_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM category GROUP BY category_id HAVING count(*) > 1 OR bool_or(category_id IS NULL) UNION ALL
SELECT 'actor' AS table_name, concat_ws('|', coalesce(CAST(actor_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM actor GROUP BY actor_id HAVING count(*) > 1 OR bool_or(actor_id IS NULL) UNION ALL
SELECT 'renter' AS table_name, concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM renter GROUP BY customer_id HAVING count(*) > 1 OR bool_or(customer_id IS NULL) UNION ALL
SELECT 'staff' AS table_name, concat_ws('|', coalesce(CAST(staff_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM staff GROUP BY staff_id HAVING count(*) > 1 OR bool_or(staff_id IS NULL) UNION ALL
SELECT 'address' AS table_name, concat_ws('|', coalesce(CAST(address_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM address GROUP BY address_id HAVING count(*) > 1 OR bool_or(address_id IS NULL) UNION ALL
SELECT 'city' AS table_name, concat_ws('|', coalesce(CAST(city_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM city GROUP BY city_id HAVING count(*) > 1 OR bool_or(city_id IS NULL) UNION ALL
SELECT 'film_category' AS table_name, concat_ws('|', coalesce(CAST(film_id AS VARCHAR), ''), coalesce(CAST(category_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM film_category GROUP BY film_id, category_id HAVING count(*) > 1 OR bool_or(film_id IS NULL OR category_id IS NULL) UNION ALL
SELECT 'film_actor' AS table_name, concat_ws('|', coalesce(CAST(actor_id AS VARCHAR), ''), coalesce(CAST(film_id AS VARCHAR), '')) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM film_actor GROUP BY actor_id, film_id HAVING count(*) > 1 OR bool_or(actor_id IS NULL OR film_id IS NULL)

SELECT 'rental' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM rental
UNION ALL SELECT 'payment' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM payment
UNION ALL SELECT 'inventory' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM inventory
UNION ALL SELECT 'film' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM film
UNION ALL SELECT 'film_category' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM film_category
UNION ALL SELECT 'actor' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM actor
UNION ALL SELECT 'film_actor' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM film_actor
UNION ALL SELECT 'renter' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM renter
UNION ALL SELECT 'address' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM address
UNION ALL SELECT 'category' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM category
UNION ALL SELECT 'city' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM city
UNION ALL SELECT 'staff' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM staff

SELECT 'category_name_not_null' AS rule, 'category' AS table_name, CAST(count(*) FILTER (WHERE coalesce(name IS NULL, false)) AS BIGINT) AS violations FROM category UNION ALL
SELECT 'category_name_max_100' AS rule, 'category' AS table_name, CAST(count(*) FILTER (WHERE coalesce(length(name) > 100, false)) AS BIGINT) AS violations FROM category UNION ALL
SELECT 'actor_label_max_100' AS rule, 'actor' AS table_name, CAST(count(*) FILTER (WHERE coalesce(length(concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))) > 100, false)) AS BIGINT) AS violations FROM actor UNION ALL
SELECT 'film_title_not_null' AS rule, 'film' AS table_name, CAST(count(*) FILTER (WHERE coalesce(title IS NULL, false)) AS BIGINT) AS violations FROM film UNION ALL
SELECT 'film_title_max_200' AS rule, 'film' AS table_name, CAST(count(*) FILTER (WHERE coalesce(length(title) > 200, false)) AS BIGINT) AS violations FROM film UNION ALL
SELECT 'location_label_max_100' AS rule, 'city' AS table_name, CAST(count(*) FILTER (WHERE coalesce(length(concat(coalesce(city, ''), ' - ', coalesce(country, ''))) > 100, false)) AS BIGINT) AS violations FROM city UNION ALL
SELECT 'customer_label_max_100' AS rule, 'renter' AS table_name, CAST(count(*) FILTER (WHERE coalesce(length(concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))) > 100, false)) AS BIGINT) AS violations FROM renter UNION ALL
SELECT 'staff_label_max_100' AS rule, 'staff' AS table_name, CAST(count(*) FILTER (WHERE coalesce(length(concat(coalesce(first_name, ''), ' ', coalesce(last_name, ''))) > 100, false)) AS BIGINT) AS violations FROM staff UNION ALL
SELECT 'payment_amount_range' AS rule, 'payment' AS table_name, CAST(count(*) FILTER (WHERE coalesce(amount < -99999999.99 OR amount > 99999999.99, false)) AS BIGINT) AS violations FROM payment

SELECT 'rental' AS table_name, 'rental_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rental_id) AS BIGINT) AS nulls, CAST(count(DISTINCT rental_id) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'rental' AS table_name, 'rental_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rental_date) AS BIGINT) AS nulls, CAST(count(DISTINCT rental_date) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'rental' AS table_name, 'inventory_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(inventory_id) AS BIGINT) AS nulls, CAST(count(DISTINCT inventory_id) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'rental' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'rental' AS table_name, 'return_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(return_date) AS BIGINT) AS nulls, CAST(count(DISTINCT return_date) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'rental' AS table_name, 'staff_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(staff_id) AS BIGINT) AS nulls, CAST(count(DISTINCT staff_id) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'rental' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM rental UNION ALL
SELECT 'payment' AS table_name, 'payment_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(payment_id) AS BIGINT) AS nulls, CAST(count(DISTINCT payment_id) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'payment' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'payment' AS table_name, 'staff_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(staff_id) AS BIGINT) AS nulls, CAST(count(DISTINCT staff_id) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'payment' AS table_name, 'rental_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rental_id) AS BIGINT) AS nulls, CAST(count(DISTINCT rental_id) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'payment' AS table_name, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(amount) AS BIGINT) AS nulls, CAST(count(DISTINCT amount) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'payment' AS table_name, 'payment_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(payment_date) AS BIGINT) AS nulls, CAST(count(DISTINCT payment_date) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'payment' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM payment UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(inventory_id) AS BIGINT) AS nulls, CAST(count(DISTINCT inventory_id) AS BIGINT) AS distinct_values FROM inventory UNION ALL
SELECT 'inventory' AS table_name, 'film_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(film_id) AS BIGINT) AS nulls, CAST(count(DISTINCT film_id) AS BIGINT) AS distinct_values FROM inventory UNION ALL
SELECT 'inventory' AS table_name, 'store_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(store_id) AS BIGINT) AS nulls, CAST(count(DISTINCT store_id) AS BIGINT) AS distinct_values FROM inventory UNION ALL
SELECT 'inventory' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM inventory UNION ALL
SELECT 'film' AS table_name, 'film_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(film_id) AS BIGINT) AS nulls, CAST(count(DISTINCT film_id) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'title' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(title) AS BIGINT) AS nulls, CAST(count(DISTINCT title) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'description' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(description) AS BIGINT) AS nulls, CAST(count(DISTINCT description) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'release_year' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(release_year) AS BIGINT) AS nulls, CAST(count(DISTINCT release_year) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'rental_duration' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rental_duration) AS BIGINT) AS nulls, CAST(count(DISTINCT rental_duration) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'rental_rate' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rental_rate) AS BIGINT) AS nulls, CAST(count(DISTINCT rental_rate) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'length_min' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(length_min) AS BIGINT) AS nulls, CAST(count(DISTINCT length_min) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'replacement_cost' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(replacement_cost) AS BIGINT) AS nulls, CAST(count(DISTINCT replacement_cost) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'rating' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rating) AS BIGINT) AS nulls, CAST(count(DISTINCT rating) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'special_features' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(special_features) AS BIGINT) AS nulls, CAST(count(DISTINCT special_features) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM film UNION ALL
SELECT 'film_category' AS table_name, 'film_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(film_id) AS BIGINT) AS nulls, CAST(count(DISTINCT film_id) AS BIGINT) AS distinct_values FROM film_category UNION ALL
SELECT 'film_category' AS table_name, 'category_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(category_id) AS BIGINT) AS nulls, CAST(count(DISTINCT category_id) AS BIGINT) AS distinct_values FROM film_category UNION ALL
SELECT 'film_category' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM film_category UNION ALL
SELECT 'category' AS table_name, 'category_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(category_id) AS BIGINT) AS nulls, CAST(count(DISTINCT category_id) AS BIGINT) AS distinct_values FROM category UNION ALL
SELECT 'category' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(name) AS BIGINT) AS nulls, CAST(count(DISTINCT name) AS BIGINT) AS distinct_values FROM category UNION ALL
SELECT 'category' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM category UNION ALL
SELECT 'actor' AS table_name, 'actor_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(actor_id) AS BIGINT) AS nulls, CAST(count(DISTINCT actor_id) AS BIGINT) AS distinct_values FROM actor UNION ALL
SELECT 'actor' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(first_name) AS BIGINT) AS nulls, CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_values FROM actor UNION ALL
SELECT 'actor' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_name) AS BIGINT) AS nulls, CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_values FROM actor UNION ALL
SELECT 'actor' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM actor UNION ALL
SELECT 'film_actor' AS table_name, 'actor_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(actor_id) AS BIGINT) AS nulls, CAST(count(DISTINCT actor_id) AS BIGINT) AS distinct_values FROM film_actor UNION ALL
SELECT 'film_actor' AS table_name, 'film_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(film_id) AS BIGINT) AS nulls, CAST(count(DISTINCT film_id) AS BIGINT) AS distinct_values FROM film_actor UNION ALL
SELECT 'film_actor' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM film_actor UNION ALL
SELECT 'renter' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(customer_id) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'store_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(store_id) AS BIGINT) AS nulls, CAST(count(DISTINCT store_id) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(first_name) AS BIGINT) AS nulls, CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_name) AS BIGINT) AS nulls, CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(email) AS BIGINT) AS nulls, CAST(count(DISTINCT email) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'address_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(address_id) AS BIGINT) AS nulls, CAST(count(DISTINCT address_id) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'active' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(active) AS BIGINT) AS nulls, CAST(count(DISTINCT active) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'create_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(create_date) AS BIGINT) AS nulls, CAST(count(DISTINCT create_date) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'renter' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM renter UNION ALL
SELECT 'address' AS table_name, 'address_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(address_id) AS BIGINT) AS nulls, CAST(count(DISTINCT address_id) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'address' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(address) AS BIGINT) AS nulls, CAST(count(DISTINCT address) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'address2' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(address2) AS BIGINT) AS nulls, CAST(count(DISTINCT address2) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'district' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(district) AS BIGINT) AS nulls, CAST(count(DISTINCT district) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS nulls, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'postal_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(postal_code) AS BIGINT) AS nulls, CAST(count(DISTINCT postal_code) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'phone' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(phone) AS BIGINT) AS nulls, CAST(count(DISTINCT phone) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'address' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM address UNION ALL
SELECT 'city' AS table_name, 'city_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city_id) AS BIGINT) AS nulls, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_values FROM city UNION ALL
SELECT 'city' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(city) AS BIGINT) AS nulls, CAST(count(DISTINCT city) AS BIGINT) AS distinct_values FROM city UNION ALL
SELECT 'city' AS table_name, 'country_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(country_id) AS BIGINT) AS nulls, CAST(count(DISTINCT country_id) AS BIGINT) AS distinct_values FROM city UNION ALL
SELECT 'city' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(country) AS BIGINT) AS nulls, CAST(count(DISTINCT country) AS BIGINT) AS distinct_values FROM city UNION ALL
SELECT 'city' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM city UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(staff_id) AS BIGINT) AS nulls, CAST(count(DISTINCT staff_id) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(first_name) AS BIGINT) AS nulls, CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_name) AS BIGINT) AS nulls, CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'address_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(address_id) AS BIGINT) AS nulls, CAST(count(DISTINCT address_id) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(email) AS BIGINT) AS nulls, CAST(count(DISTINCT email) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'store_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(store_id) AS BIGINT) AS nulls, CAST(count(DISTINCT store_id) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'active' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(active) AS BIGINT) AS nulls, CAST(count(DISTINCT active) AS BIGINT) AS distinct_values FROM staff UNION ALL
SELECT 'staff' AS table_name, 'last_update' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(last_update) AS BIGINT) AS nulls, CAST(count(DISTINCT last_update) AS BIGINT) AS distinct_values FROM staff

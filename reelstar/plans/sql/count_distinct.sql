SELECT CAST(year(rental_date) AS INTEGER) AS ano, CAST(month(rental_date) AS INTEGER) AS mes, CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM rental GROUP BY 1, 2

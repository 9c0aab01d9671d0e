SELECT * FROM rental WHERE year(rental_date) = 2025 AND month(rental_date) = 3

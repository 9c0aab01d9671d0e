SELECT min(rental_date) AS lo, max(rental_date) AS hi FROM rental

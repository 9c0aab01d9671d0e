SELECT rental_id, rental_date, rental_date + INTERVAL 1 MONTH AS next_month FROM rental

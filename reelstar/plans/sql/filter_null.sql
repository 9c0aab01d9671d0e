SELECT * FROM payment WHERE rental_id IS NULL

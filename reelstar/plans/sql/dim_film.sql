SELECT film_id AS id, title AS nome FROM film

WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT r.rental_id, i.film_id FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id

WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.film_id, CAST(count(*) AS BIGINT) AS rentals FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20

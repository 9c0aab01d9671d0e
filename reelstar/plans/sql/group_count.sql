WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT r.staff_id, i.store_id, CAST(count(r.rental_id) AS BIGINT) AS rentals FROM cur r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2

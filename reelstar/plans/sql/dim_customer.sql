WITH cr AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
SELECT cr.customer_id AS id, concat(coalesce(cr.first_name, ''), ' ', coalesce(cr.last_name, '')) AS nome, a.city_id AS id_localizacao FROM cr JOIN address a ON a.address_id = cr.address_id JOIN city c ON c.city_id = a.city_id

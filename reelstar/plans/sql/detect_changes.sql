WITH cr AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
f AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update) = 1)
SELECT cr.customer_id, cr.first_name, cr.last_name, cr.address_id FROM cr JOIN f ON f.customer_id = cr.customer_id
WHERE cr.first_name IS DISTINCT FROM f.first_name OR cr.last_name IS DISTINCT FROM f.last_name OR cr.address_id IS DISTINCT FROM f.address_id

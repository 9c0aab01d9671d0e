WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment)
SELECT r.rental_id, p.payment_id, p.amount FROM cur r LEFT JOIN pay p ON p.rental_id = r.rental_id

WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update,
 (rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)) AS orphan FROM pay

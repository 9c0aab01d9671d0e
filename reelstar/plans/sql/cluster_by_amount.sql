WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date, last_update FROM pay

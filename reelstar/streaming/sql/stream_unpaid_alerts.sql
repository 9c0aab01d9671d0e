WITH rr AS (SELECT rental_id, any_value(customer_id) AS customer_id, any_value(rental_date) AS rental_date FROM rental GROUP BY rental_id),
hi AS (SELECT max(payment_date) AS hi FROM payment)
SELECT rr.rental_id, rr.customer_id, rr.rental_date, rr.rental_date + INTERVAL 7 DAY AS due FROM rr, hi
WHERE rr.rental_date + INTERVAL 7 DAY <= hi.hi AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = rr.rental_id AND p.payment_date >= rr.rental_date AND p.payment_date <= rr.rental_date + INTERVAL 7 DAY)

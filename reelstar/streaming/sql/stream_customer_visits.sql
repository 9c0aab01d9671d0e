WITH rr AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental),
g AS (SELECT *, CASE WHEN lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) IS NULL OR epoch_us(rental_date - lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id)) > 7200000000 THEN 1 ELSE 0 END AS st FROM rr),
s AS (SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) + INTERVAL 2 HOUR AS visit_end, CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals FROM s GROUP BY customer_id, sid

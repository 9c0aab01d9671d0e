WITH rr AS (SELECT DISTINCT rental_id, rental_date FROM rental),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT CAST(year(rr.rental_date) AS INTEGER) AS ano, CAST(month(rr.rental_date) AS INTEGER) AS mes, CAST(count(DISTINCT rr.rental_id) AS BIGINT) AS rentals,
 CAST(coalesce(sum(rp.v), 0) AS DECIMAL(18,2)) AS revenue FROM (SELECT DISTINCT rental_id, rental_date FROM rr) rr LEFT JOIN rp ON rp.rental_id = rr.rental_id GROUP BY 1, 2

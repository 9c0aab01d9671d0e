WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT r.rental_id, f.rental_rate AS rate, CAST(coalesce(rp.n, 0) AS BIGINT) AS payments, CAST(rp.v AS DECIMAL(18,2)) AS paid,
 CASE WHEN rp.n IS NULL THEN 'unpaid' WHEN f.rental_rate IS NULL THEN 'unknown' WHEN rp.v < f.rental_rate THEN 'under' WHEN rp.v = f.rental_rate THEN 'exact' ELSE 'over' END AS status
FROM cur r LEFT JOIN rp ON rp.rental_id = r.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id

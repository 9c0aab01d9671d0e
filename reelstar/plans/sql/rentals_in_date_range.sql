WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT CAST(r.rental_date AS DATE) AS day, CAST(count(*) AS BIGINT) AS rentals, CAST(sum(rp.v) AS DECIMAL(18,2)) AS revenue
FROM cur r LEFT JOIN rp ON rp.rental_id = r.rental_id
WHERE r.rental_date >= TIMESTAMP '2025-03-01 00:00:00' AND r.rental_date < TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1

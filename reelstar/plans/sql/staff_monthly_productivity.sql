WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id),
sm AS (SELECT r.staff_id, CAST(year(r.rental_date) AS INTEGER) AS ano, CAST(month(r.rental_date) AS INTEGER) AS mes, CAST(count(*) AS BIGINT) AS rentals, CAST(sum(rp.v) AS DECIMAL(18,2)) AS revenue
  FROM cur r JOIN staff s ON s.staff_id = r.staff_id LEFT JOIN rp ON rp.rental_id = r.rental_id GROUP BY 1, 2, 3)
SELECT staff_id, ano, mes, rentals, revenue, CAST(rentals AS DOUBLE) / sum(rentals) OVER (PARTITION BY ano, mes) AS share FROM sm

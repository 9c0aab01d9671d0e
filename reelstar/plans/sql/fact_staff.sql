WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment)
SELECT r.staff_id AS id_funcionario, CAST(count(*) AS BIGINT) AS qty, CAST(sum(p.amount) AS DECIMAL(18,2)) AS valor_total
FROM cur r JOIN staff s ON s.staff_id = r.staff_id LEFT JOIN pay p ON p.rental_id = r.rental_id GROUP BY 1

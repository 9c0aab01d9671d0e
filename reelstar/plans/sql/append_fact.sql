WITH g AS (WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
pr AS (SELECT r.rental_id, r.rental_date, p.amount FROM cur r LEFT JOIN pay p ON p.rental_id = r.rental_id)
SELECT cal.id AS id_tempo, CAST(count(pr.rental_id) AS BIGINT) AS qty, CAST(coalesce(sum(pr.amount), 0) AS DECIMAL(18,2)) AS valor_total
FROM cal LEFT JOIN pr ON cal.ano = year(pr.rental_date) AND cal.mes = month(pr.rental_date) GROUP BY cal.id)
SELECT id_tempo, qty AS quantidade_emprestimos, valor_total FROM g UNION ALL SELECT id_tempo, qty, valor_total FROM g

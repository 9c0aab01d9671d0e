WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental)),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id)
SELECT cal.id AS id_tempo, CAST(count(r.rental_id) AS BIGINT) AS qty, CAST(coalesce(sum(rp.v), 0) AS DECIMAL(18,2)) AS valor_total
FROM cal LEFT JOIN cur r ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) LEFT JOIN rp ON rp.rental_id = r.rental_id GROUP BY 1

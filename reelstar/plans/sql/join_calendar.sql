WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental))
SELECT cal.id AS id_tempo, cal.ano, cal.mes, CAST(count(r.rental_id) AS BIGINT) AS rentals FROM cal LEFT JOIN cur r ON cal.ano = year(r.rental_date) AND cal.mes = month(r.rental_date) GROUP BY 1, 2, 3

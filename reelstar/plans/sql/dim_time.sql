WITH cal AS (SELECT CAST(row_number() OVER (ORDER BY d) AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental))
SELECT id, mes, ano FROM cal

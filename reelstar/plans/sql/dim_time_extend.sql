WITH e AS (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d
           FROM rental WHERE last_update < TIMESTAMP '2024-06-01 00:00:00'),
a AS (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS d FROM rental),
f AS (SELECT row_number() OVER (ORDER BY d) AS id, d FROM e),
added AS (SELECT (SELECT coalesce(max(id), 0) FROM f) + row_number() OVER (ORDER BY d) AS id, d FROM a WHERE d NOT IN (SELECT d FROM e))
SELECT CAST(id AS BIGINT) AS id, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano FROM (SELECT * FROM f UNION ALL SELECT * FROM added) u

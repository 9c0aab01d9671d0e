WITH cur AS (SELECT * FROM rental WHERE rental_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
r AS (SELECT c.rental_id, date_trunc('month', c.rental_date) AS m, k.known
  FROM cur c JOIN (SELECT rental_id, min(last_update) AS known FROM rental GROUP BY 1) k ON k.rental_id = c.rental_id),
p AS (SELECT rental_id, amount, coalesce(last_update, payment_date) AS known FROM pay),
months AS (SELECT unnest(generate_series(date_trunc('month', min(rental_date)), date_trunc('month', max(rental_date)), INTERVAL 1 MONTH)) AS m FROM rental),
latest AS (SELECT date_trunc('month', greatest((SELECT max(known) FROM r), (SELECT max(known) FROM p))) AS l),
grid AS (SELECT m, unnest(generate_series(0, date_diff('month', m, l))) AS k FROM months, latest),
nr AS (SELECT g.m, g.k, count(r.rental_id) AS rentals FROM grid g LEFT JOIN r ON r.m = g.m AND r.known < g.m + to_months(CAST(g.k + 1 AS INTEGER)) GROUP BY 1, 2),
rp AS (SELECT r.m, p.amount, greatest(r.known, p.known) AS known FROM r JOIN p ON p.rental_id = r.rental_id),
np AS (SELECT g.m, g.k, sum(rp.amount) AS revenue FROM grid g LEFT JOIN rp ON rp.m = g.m AND rp.known < g.m + to_months(CAST(g.k + 1 AS INTEGER)) GROUP BY 1, 2)
SELECT CAST(year(nr.m) AS INTEGER) AS ano, CAST(month(nr.m) AS INTEGER) AS mes, CAST(nr.k AS INTEGER) AS k, rentals, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM nr JOIN np ON np.m = nr.m AND np.k = nr.k

WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(rental_date) FROM cur)),
    greatest((SELECT max(rental_date) FROM cur), (SELECT max(payment_date) FROM payment)), INTERVAL 1 MONTH)) AS m),
open AS (
  SELECT m, rental_date, rental_rate
  FROM months JOIN cur ON rental_date < m + INTERVAL 1 MONTH LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
  WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = cur.rental_id AND p.payment_date < m + INTERVAL 1 MONTH))
SELECT year(m)::INT AS ano, month(m)::INT AS mes, date_diff('month', rental_date, m)::INT AS age_months,
  count(*) AS unpaid, sum(rental_rate)::DECIMAL(18,2) AS valor
FROM open GROUP BY ALL

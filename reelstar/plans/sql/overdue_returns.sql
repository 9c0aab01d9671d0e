WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
h AS (SELECT r.rental_date, i.store_id, f.rental_duration, epoch_us(r.return_date - r.rental_date) / 86400000000.0 AS held
  FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id WHERE r.return_date IS NOT NULL)
SELECT CAST(year(rental_date) AS INTEGER) AS ano, CAST(month(rental_date) AS INTEGER) AS mes, store_id, CAST(count(*) AS BIGINT) AS returned,
 CAST(count(*) FILTER (WHERE held > rental_duration) AS BIGINT) AS overdue,
 CAST(coalesce(sum(held - rental_duration) FILTER (WHERE held > rental_duration), 0) AS DOUBLE) AS excess_days FROM h GROUP BY 1, 2, 3

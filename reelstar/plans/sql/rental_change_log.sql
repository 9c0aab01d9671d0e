WITH pr AS (SELECT year(rental_date) AS ano, month(rental_date) AS mes, rental_id, count(*) AS n_rows, count(DISTINCT (rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update)) AS n_distinct,
  count(DISTINCT last_update) AS n_versions,
  bool_or(coalesce(epoch_us(last_update - coalesce(return_date, rental_date)) > 72 * 3600000000, false)) AS late FROM rental GROUP BY 1, 2, 3)
SELECT CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes, CAST(sum(n_rows) AS BIGINT) AS rows, CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS repeats,
 CAST(count(*) AS BIGINT) AS rentals, CAST(count(*) FILTER (WHERE n_versions >= 2) AS BIGINT) AS versioned, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late FROM pr GROUP BY 1, 2

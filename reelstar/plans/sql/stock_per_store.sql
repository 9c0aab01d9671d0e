WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id),
lastr AS (SELECT inventory_id, max(rental_date) AS d FROM cur GROUP BY 1),
outf AS (SELECT c.inventory_id, bool_or(c.return_date IS NULL) AS out FROM cur c JOIN lastr l ON l.inventory_id = c.inventory_id AND l.d = c.rental_date GROUP BY 1)
SELECT i.store_id, fcv.category_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(*) FILTER (WHERE coalesce(o.out, false)) AS BIGINT) AS out
FROM inventory i LEFT JOIN outf o ON o.inventory_id = i.inventory_id LEFT JOIN fcv ON fcv.film_id = i.film_id GROUP BY 1, 2

WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
rp AS (SELECT rental_id, count(*) AS n, sum(amount) AS v FROM pay WHERE rental_id IS NOT NULL GROUP BY rental_id),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id),
fr AS (SELECT f.film_id, f.title, CAST(coalesce(sum(rp.v), 0) AS DECIMAL(18,2)) AS revenue
  FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id LEFT JOIN cur r ON r.inventory_id = i.inventory_id LEFT JOIN rp ON rp.rental_id = r.rental_id GROUP BY 1, 2),
rk AS (SELECT fcv.category_id, fr.*, row_number() OVER (PARTITION BY fcv.category_id ORDER BY fr.revenue DESC, fr.film_id) AS rank FROM fr JOIN fcv ON fcv.film_id = fr.film_id)
SELECT category_id, CAST(rank AS INTEGER) AS rank, film_id, title, revenue FROM rk WHERE rank <= 5

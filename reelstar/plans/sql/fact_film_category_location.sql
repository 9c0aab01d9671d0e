WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
fv AS (SELECT i.inventory_id, i.film_id FROM inventory i JOIN film f ON f.film_id = i.film_id),
fcv AS (SELECT DISTINCT fc.film_id, fc.category_id FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT fv.film_id AS id_filme, fcv.category_id AS id_categoria, s.staff_id AS id_localizacao, CAST(count(*) AS BIGINT) AS qty
FROM cur r LEFT JOIN fv ON fv.inventory_id = r.inventory_id LEFT JOIN fcv ON fcv.film_id = fv.film_id
LEFT JOIN staff s ON s.staff_id = r.staff_id GROUP BY 1, 2, 3

WITH cur AS (SELECT * FROM rental WHERE rental_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
paid AS (SELECT r.inventory_id, p.payment_date, p.amount FROM pay p JOIN cur r ON r.rental_id = p.rental_id)
SELECT i.inventory_id, i.store_id, i.film_id, f.replacement_cost AS cost,
  (SELECT count(*) FROM cur r WHERE r.inventory_id = i.inventory_id) AS rentals,
  CAST(coalesce((SELECT sum(amount) FROM paid WHERE paid.inventory_id = i.inventory_id), 0) AS DECIMAL(18,2)) AS earned,
  (SELECT min(a.payment_date) FROM paid a WHERE a.inventory_id = i.inventory_id AND f.replacement_cost <=
    (SELECT sum(b.amount) FROM paid b WHERE b.inventory_id = a.inventory_id AND b.payment_date <= a.payment_date)) AS paid_back_at
FROM inventory i LEFT JOIN film f ON f.film_id = i.film_id

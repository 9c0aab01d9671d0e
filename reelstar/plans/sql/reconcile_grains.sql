WITH cur AS (SELECT * FROM rental WHERE rental_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
who AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
x AS (SELECT r.rental_id,
    CASE WHEN i.inventory_id IS NULL THEN 'inventory' END AS no_copy,
    CASE WHEN f.film_id IS NULL THEN 'film' END AS no_film,
    (SELECT count(DISTINCT c.category_id) FROM film_category fc JOIN category c ON c.category_id = fc.category_id WHERE fc.film_id = f.film_id) AS cats,
    (SELECT count(DISTINCT a.actor_id) FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id WHERE fa.film_id = f.film_id) AS acts,
    CASE WHEN w.customer_id IS NULL THEN 'customer' WHEN ad.address_id IS NULL THEN 'address' WHEN ci.city_id IS NULL THEN 'city' END AS no_place,
    CASE WHEN r.staff_id IN (SELECT staff_id FROM staff) THEN NULL ELSE 'staff' END AS no_clerk,
    greatest(1, (SELECT count(*) FROM pay p WHERE p.rental_id = r.rental_id)) AS pairs
  FROM cur r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
  LEFT JOIN who w ON w.customer_id = r.customer_id LEFT JOIN address ad ON ad.address_id = w.address_id LEFT JOIN city ci ON ci.city_id = ad.city_id),
v AS (SELECT 'fact_film_month' AS grain, no_copy AS reason, 1 AS q FROM x
  UNION ALL SELECT 'fact_film_category_month', coalesce(no_copy, no_film, CASE WHEN cats = 0 THEN 'category' END), cats FROM x
  UNION ALL SELECT 'fact_actor_category_month', coalesce(no_copy, no_film, CASE WHEN cats = 0 THEN 'category' WHEN acts = 0 THEN 'actor' END), cats * acts FROM x
  UNION ALL SELECT 'fact_customer_location_month', no_place, 1 FROM x
  UNION ALL SELECT 'fact_staff', no_clerk, pairs FROM x
  UNION ALL SELECT 'fact_film_category_location', NULL, greatest(cats, 1) FROM x
  UNION ALL SELECT 'fact_month', NULL, pairs FROM x
  UNION ALL SELECT 'fact_paid_unpaid', NULL, pairs FROM x)
SELECT grain, coalesce(reason, 'counted') AS reason, count(*) AS rentals, CAST(coalesce(sum(q) FILTER (reason IS NULL), 0) AS BIGINT) AS qty FROM v GROUP BY 1, 2

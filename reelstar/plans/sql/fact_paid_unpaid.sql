WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
pay AS (SELECT DISTINCT * FROM payment),
pr AS (SELECT r.rental_id, p.amount FROM cur r LEFT JOIN pay p ON p.rental_id = r.rental_id),
unpaid AS (SELECT r.rental_id, r.inventory_id FROM cur r WHERE NOT EXISTS (SELECT 1 FROM pay p WHERE p.rental_id = r.rental_id))
SELECT (SELECT CAST(count(*) AS BIGINT) FROM pr) AS qty,
 (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM pr) AS valor_total,
 (SELECT CAST(count(*) AS BIGINT) FROM unpaid) AS qtd_emprestimos_nao_pagos,
 (SELECT CAST(sum(f.rental_rate) AS DOUBLE) FROM unpaid u JOIN inventory i ON i.inventory_id = u.inventory_id JOIN film f ON f.film_id = i.film_id) AS valor_total_nao_pago

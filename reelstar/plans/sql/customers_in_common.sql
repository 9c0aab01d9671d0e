WITH cur AS (SELECT * FROM rental WHERE rental_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
s AS (SELECT DISTINCT 'month' AS kind, CAST(year(rental_date) * 100 + month(rental_date) AS BIGINT) AS id, customer_id FROM cur
  UNION ALL SELECT DISTINCT 'store', CAST(store_id AS BIGINT), customer_id FROM cur JOIN inventory USING (inventory_id)),
n AS (SELECT kind, id, count(*) AS n FROM s GROUP BY 1, 2)
SELECT a.kind, a.id AS first_id, b.id AS second_id, any_value(na.n) AS first_customers, any_value(nb.n) AS second_customers, count(*) AS shared_customers
FROM s a JOIN s b ON a.kind = b.kind AND a.customer_id = b.customer_id AND a.id < b.id
JOIN n na ON na.kind = a.kind AND na.id = a.id JOIN n nb ON nb.kind = b.kind AND nb.id = b.id GROUP BY 1, 2, 3

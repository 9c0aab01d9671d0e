WITH tcr AS (SELECT * FROM renter WHERE last_update < TIMESTAMP '2023-06-01 00:00:00' QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
cr AS (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
t AS (SELECT cr.customer_id AS id, concat(coalesce(cr.first_name, ''), ' ', coalesce(cr.last_name, '')) AS nome, a.city_id AS id_localizacao FROM tcr cr JOIN address a ON a.address_id = cr.address_id JOIN city c ON c.city_id = a.city_id),
s AS (SELECT cr.customer_id AS id, concat(coalesce(cr.first_name, ''), ' ', coalesce(cr.last_name, '')) AS nome, a.city_id AS id_localizacao FROM cr JOIN address a ON a.address_id = cr.address_id JOIN city c ON c.city_id = a.city_id)
SELECT coalesce(t.id, s.id) AS id,
 CASE WHEN t.id IS NULL OR (s.id IS NOT NULL AND (t.nome IS DISTINCT FROM s.nome OR t.id_localizacao IS DISTINCT FROM s.id_localizacao)) THEN s.nome ELSE t.nome END AS nome,
 CASE WHEN t.id IS NULL OR (s.id IS NOT NULL AND (t.nome IS DISTINCT FROM s.nome OR t.id_localizacao IS DISTINCT FROM s.id_localizacao)) THEN s.id_localizacao ELSE t.id_localizacao END AS id_localizacao,
 CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NOT NULL AND (t.nome IS DISTINCT FROM s.nome OR t.id_localizacao IS DISTINCT FROM s.id_localizacao) THEN 'updated' ELSE 'kept' END AS action
FROM t FULL OUTER JOIN s ON s.id = t.id

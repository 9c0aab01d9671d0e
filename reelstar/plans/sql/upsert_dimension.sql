WITH t AS (SELECT film_id AS id, lower(title) AS nome FROM film WHERE film_id IN (SELECT film_id FROM inventory)), s AS (SELECT film_id AS id, title AS nome FROM film)
SELECT coalesce(t.id, s.id) AS id,
 CASE WHEN t.id IS NULL OR (s.id IS NOT NULL AND t.nome IS DISTINCT FROM s.nome) THEN s.nome ELSE t.nome END AS nome,
 CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NOT NULL AND t.nome IS DISTINCT FROM s.nome THEN 'updated' ELSE 'kept' END AS action
FROM t FULL OUTER JOIN s ON s.id = t.id

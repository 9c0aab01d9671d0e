WITH t AS (SELECT category_id AS id, upper(name) || ' ' AS nome FROM category WHERE category_id < (SELECT max(category_id) FROM category)),
s AS (SELECT category_id AS id, name AS nome FROM category)
SELECT coalesce(t.id, s.id) AS id,
 CASE WHEN t.id IS NULL OR (s.id IS NOT NULL AND lower(rtrim(t.nome)) <> lower(rtrim(s.nome))) THEN s.nome ELSE t.nome END AS nome,
 CASE WHEN t.id IS NULL THEN 'inserted' WHEN s.id IS NOT NULL AND lower(rtrim(t.nome)) <> lower(rtrim(s.nome)) THEN 'updated' ELSE 'kept' END AS action
FROM t FULL OUTER JOIN s ON s.id = t.id

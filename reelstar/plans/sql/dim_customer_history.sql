WITH rw AS (SELECT DISTINCT ON (customer_id, last_update) * FROM renter),
v AS (SELECT rw.customer_id, rw.last_update, concat(coalesce(rw.first_name, ''), ' ', coalesce(rw.last_name, '')) AS nome, ci.city_id AS id_localizacao
  FROM rw LEFT JOIN address a ON a.address_id = rw.address_id LEFT JOIN city ci ON ci.city_id = a.city_id),
fl AS (SELECT *, lag(nome) OVER (PARTITION BY customer_id ORDER BY last_update) AS pn, lag(id_localizacao) OVER (PARTITION BY customer_id ORDER BY last_update) AS pl,
  row_number() OVER (PARTITION BY customer_id ORDER BY last_update) AS rn FROM v),
st AS (SELECT * FROM fl WHERE rn = 1 OR nome IS DISTINCT FROM pn OR id_localizacao IS DISTINCT FROM pl)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY last_update) AS INTEGER) AS version, nome, id_localizacao,
 last_update AS valid_from, lead(last_update) OVER (PARTITION BY customer_id ORDER BY last_update) AS valid_to,
 lead(last_update) OVER (PARTITION BY customer_id ORDER BY last_update) IS NULL AS is_current FROM st

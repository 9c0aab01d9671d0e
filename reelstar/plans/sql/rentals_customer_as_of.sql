WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
versions AS (SELECT DISTINCT customer_id, last_update AS valid_from, first_name, last_name, address_id FROM renter)
SELECT rental_id, cur.customer_id, rental_date, valid_from,
  CASE WHEN valid_from IS NOT NULL THEN coalesce(first_name, '') || ' ' || coalesce(last_name, '') END AS nome,
  city.city_id AS id_localizacao
FROM cur ASOF LEFT JOIN versions ON cur.customer_id = versions.customer_id AND rental_date >= valid_from
LEFT JOIN address ON address.address_id = versions.address_id LEFT JOIN city ON city.city_id = address.city_id

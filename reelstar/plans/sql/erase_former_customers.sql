WITH former AS (
  SELECT customer_id FROM (SELECT * FROM renter QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1) WHERE NOT active),
gone AS (
  SELECT address_id FROM renter WHERE customer_id IN (FROM former)
  EXCEPT SELECT address_id FROM renter WHERE customer_id NOT IN (FROM former) EXCEPT SELECT address_id FROM staff)
SELECT customer_id, r.last_update,
  CASE WHEN f THEN '' ELSE first_name END AS first_name, CASE WHEN NOT f THEN last_name END AS last_name, CASE WHEN NOT f THEN email END AS email,
  r.address_id, CASE WHEN g THEN '' ELSE address END AS address, CASE WHEN NOT g THEN address2 END AS address2,
  CASE WHEN NOT g THEN postal_code END AS postal_code, CASE WHEN g THEN '' ELSE phone END AS phone
FROM (SELECT *, customer_id IN (FROM former) AS f FROM renter) r
LEFT JOIN (SELECT *, address_id IN (FROM gone) AS g FROM address) a ON a.address_id = r.address_id

WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total, CAST(count(*) FILTER (WHERE rental_id IS NULL) AS BIGINT) AS without_rental FROM pay

WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT staff_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM pay GROUP BY 1

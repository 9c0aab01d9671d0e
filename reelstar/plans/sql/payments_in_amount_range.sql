WITH pay AS (SELECT DISTINCT * FROM payment)
SELECT CAST(year(payment_date) AS INTEGER) AS ano, CAST(month(payment_date) AS INTEGER) AS mes, CAST(count(*) AS BIGINT) AS payments,
 CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM pay WHERE amount BETWEEN 4.99 AND 9.99 GROUP BY 1, 2

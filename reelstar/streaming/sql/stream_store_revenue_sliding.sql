WITH pay AS (SELECT DISTINCT * FROM payment),
ps AS (SELECT p.payment_id, p.amount, CAST(p.payment_date AS DATE) AS d, s.store_id FROM pay p JOIN staff s ON s.staff_id = p.staff_id),
fan AS (SELECT ps.*, unnest(range(0, 7)) AS k FROM ps)
SELECT CAST(d - CAST(k AS INTEGER) AS TIMESTAMP) AS window_start, CAST(d - CAST(k AS INTEGER) AS TIMESTAMP) + INTERVAL 7 DAY AS window_end, store_id,
 CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM fan GROUP BY 1, 2, 3

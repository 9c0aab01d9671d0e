WITH cm AS (SELECT DISTINCT customer_id, year(rental_date) * 12 + month(rental_date) - 1 AS mi FROM rental WHERE customer_id IS NOT NULL),
fc AS (SELECT customer_id, min(mi) AS cohort FROM cm GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM fc GROUP BY 1),
act AS (SELECT fc.cohort, cm.mi - fc.cohort AS k, count(*) AS a FROM cm JOIN fc USING (customer_id) GROUP BY 1, 2),
grid AS (SELECT sz.cohort, sz.n, unnest(range(0, (SELECT max(mi) FROM cm) - sz.cohort + 1)) AS k FROM sz)
SELECT CAST(floor(grid.cohort / 12) AS INTEGER) AS cohort_ano, CAST(grid.cohort % 12 + 1 AS INTEGER) AS cohort_mes, CAST(grid.k AS INTEGER) AS k,
 CAST(grid.n AS BIGINT) AS cohort_size, CAST(coalesce(act.a, 0) AS BIGINT) AS active FROM grid LEFT JOIN act ON act.cohort = grid.cohort AND act.k = grid.k

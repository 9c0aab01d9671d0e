WITH cur AS (SELECT * FROM rental WHERE rental_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
n AS (SELECT store_id, CAST(rental_date AS DATE) AS day, count(*) AS rentals FROM cur JOIN inventory USING (inventory_id) GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM cur),
d AS (SELECT s.store_id, days.day, coalesce(n.rentals, 0) AS rentals FROM (SELECT DISTINCT store_id FROM n) s CROSS JOIN days LEFT JOIN n ON n.store_id = s.store_id AND n.day = days.day),
e AS (SELECT *, rentals - median(rentals) OVER (PARTITION BY store_id, dayofweek(day)) AS x FROM d),
j AS (SELECT a.store_id, a.day, avg(b.rentals) FILTER (b.day < a.day) AS mean_before, avg(b.rentals) FILTER (b.day >= a.day) AS mean_after,
    avg(b.x) FILTER (b.day >= a.day) - avg(b.x) FILTER (b.day < a.day) AS step,
    sqrt((var_samp(b.x) FILTER (b.day < a.day) + var_samp(b.x) FILTER (b.day >= a.day)) / 28) AS error
  FROM e a JOIN e b ON b.store_id = a.store_id AND b.day BETWEEN a.day - 28 AND a.day + 27 GROUP BY 1, 2 HAVING count(*) = 56)
SELECT store_id, day, mean_before, mean_after, CASE WHEN error > 0 THEN step / error END AS score
FROM j WHERE abs(step) > 1e-9 AND (error = 0 OR abs(step / error) >= 4)
  AND NOT EXISTS (SELECT 1 FROM j o WHERE o.store_id = j.store_id AND o.day <> j.day AND abs(o.day - j.day) <= 28
    AND (abs(o.step) > abs(j.step) + 1e-9 OR (abs(o.step) > abs(j.step) - 1e-9 AND o.day < j.day)))

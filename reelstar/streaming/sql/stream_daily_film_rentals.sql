SELECT CAST(date_trunc('day', r.rental_date) AS TIMESTAMP) AS window_start, CAST(date_trunc('day', r.rental_date) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
 i.film_id, CAST(count(DISTINCT r.rental_id) AS BIGINT) AS rentals
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2, 3

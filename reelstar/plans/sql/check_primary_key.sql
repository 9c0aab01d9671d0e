SELECT rental_id, CAST(count(*) AS BIGINT) AS occurrences FROM rental GROUP BY rental_id HAVING count(*) > 1 OR rental_id IS NULL

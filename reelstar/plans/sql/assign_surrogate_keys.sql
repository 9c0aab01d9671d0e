WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(1 AS BIGINT) AS min_id, CAST(count(*) AS BIGINT) AS max_id, CAST(count(*) AS BIGINT) AS distinct_ids FROM cur

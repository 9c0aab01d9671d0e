SELECT store_id, CAST(count(*) AS BIGINT) AS copies, (SELECT CAST(count(*) AS BIGINT) FROM inventory) AS all_copies FROM inventory GROUP BY 1

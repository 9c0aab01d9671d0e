SELECT * FROM rental WHERE return_date IS NOT NULL AND inventory_id IS NOT NULL

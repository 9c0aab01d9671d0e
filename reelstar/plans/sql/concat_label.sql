SELECT customer_id, last_update, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS nome FROM renter

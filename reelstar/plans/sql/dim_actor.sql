SELECT actor_id AS id, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS nome FROM actor

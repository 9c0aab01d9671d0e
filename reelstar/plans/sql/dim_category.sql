SELECT category_id AS id, name AS nome FROM category

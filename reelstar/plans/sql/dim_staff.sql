SELECT s.staff_id AS id, concat(coalesce(s.first_name, ''), ' ', coalesce(s.last_name, '')) AS nome, a.city_id AS id_localizacao FROM staff s JOIN address a ON a.address_id = s.address_id JOIN city c ON c.city_id = a.city_id

SELECT city_id AS id, concat(coalesce(city, ''), ' - ', coalesce(country, '')) AS cidade FROM city

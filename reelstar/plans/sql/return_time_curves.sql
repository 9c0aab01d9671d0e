WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
held AS (
  SELECT category_id, return_date IS NOT NULL AS back,
    greatest(0, floor(date_diff('microsecond', rental_date, coalesce(return_date, (SELECT max(last_update) FROM rental))) / 86400000000))::INT AS days
  FROM cur JOIN inventory USING (inventory_id) JOIN film USING (film_id)
  JOIN (SELECT DISTINCT film_id, category_id FROM film_category) USING (film_id) JOIN category USING (category_id)),
steps AS (SELECT category_id, days, count(*) FILTER (back) AS returned FROM held GROUP BY ALL HAVING count(*) FILTER (back) > 0),
risk AS (
  SELECT s.category_id, s.days, count(*) AS at_risk, any_value(s.returned) AS returned
  FROM steps s JOIN held h ON h.category_id = s.category_id AND h.days >= s.days GROUP BY s.category_id, s.days)
SELECT category_id, days, at_risk, returned,
  (SELECT product(1 - r.returned / r.at_risk) FROM risk r WHERE r.category_id = risk.category_id AND r.days <= risk.days) AS still_out
FROM risk

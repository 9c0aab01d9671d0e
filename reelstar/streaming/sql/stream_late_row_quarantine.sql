SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update,
 coalesce(epoch_us(last_update - coalesce(return_date, rental_date)) > 72 * 3600000000, false) AS late FROM rental

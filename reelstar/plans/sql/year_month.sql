SELECT payment_id, CAST(year(payment_date) AS INTEGER) AS ano, CAST(month(payment_date) AS INTEGER) AS mes FROM payment

SELECT CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes FROM (SELECT unnest(generate_series(date_trunc('month', min(payment_date)), date_trunc('month', max(payment_date)), INTERVAL 1 MONTH)) AS d FROM payment)

WITH RECURSIVE b AS (SELECT min(rental_date) AS lo, max(rental_date) AS hi FROM rental),
c(cur, hi) AS (SELECT lo, hi FROM b WHERE lo IS NOT NULL
  UNION ALL SELECT cur + INTERVAL 1 MONTH, hi FROM c WHERE cur + INTERVAL 1 MONTH <= hi)
SELECT CAST(row_number() OVER (ORDER BY cur) AS BIGINT) AS id, CAST(month(cur) AS INTEGER) AS mes, CAST(year(cur) AS INTEGER) AS ano FROM c

-- Customers (phone digits) by number of bookings, with their share of all customers.
WITH c AS (SELECT regexp_replace(client_phone, '[^0-9]', '', 'g') AS phone, count(*) AS bookings
           FROM appointments WHERE regexp_matches(client_phone, '[0-9]') GROUP BY 1),
d AS (SELECT bookings, count(*) AS customers FROM c GROUP BY bookings)
SELECT bookings, customers, customers / (SELECT sum(customers) FROM d) AS share FROM d ORDER BY bookings

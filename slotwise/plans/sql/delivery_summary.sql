-- Push deliveries per booking: sent (HTTP 200-299), errors and total.
SELECT appointment_id, count(*) FILTER (WHERE http_code BETWEEN 200 AND 299) AS sent,
       count(*) - count(*) FILTER (WHERE http_code BETWEEN 200 AND 299) AS errors, count(*) AS total
FROM delivery_results GROUP BY appointment_id

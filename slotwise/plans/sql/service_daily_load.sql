-- Live bookings per booked day from 2025-03-25 and service group.
SELECT CAST(appointment_date AS DATE) AS date, min(service COLLATE "binary") AS service, count(*) AS booked
FROM appointments
WHERE appointment_date >= TIMESTAMP '2025-03-25 00:00:00' AND status <> 'cancelled'
GROUP BY 1, lower(strip_accents(rtrim(service)))
ORDER BY date, booked DESC, service

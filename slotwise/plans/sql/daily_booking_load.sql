-- Live bookings per booked day from 2025-03-25, with places left under capacity 8.
SELECT CAST(appointment_date AS DATE) AS date, count(*) AS booked,
       greatest(8 - count(*), 0) AS free, count(*) >= 8 AS full
FROM appointments
WHERE appointment_date >= TIMESTAMP '2025-03-25 00:00:00' AND status <> 'cancelled'
GROUP BY 1 ORDER BY 1

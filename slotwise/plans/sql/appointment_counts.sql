-- Bookings created today and all bookings.
SELECT count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-03-25') AS appointments_today,
       count(*) AS total_appointments
FROM appointments

-- Days from 2025-03-25 holding at least 8 live bookings.
SELECT strftime(CAST(appointment_date AS DATE), '%Y-%m-%d') AS busy_date, count(*) AS count
FROM appointments
WHERE appointment_date >= TIMESTAMP '2025-03-25 00:00:00' AND status <> 'cancelled'
GROUP BY CAST(appointment_date AS DATE) HAVING count(*) >= 8 ORDER BY busy_date

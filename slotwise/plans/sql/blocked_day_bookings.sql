-- Live bookings from 2025-03-25 on that fall on a blocked day, with contact fields and the reason.
SELECT a.id, a.appointment_date, a.client_name, a.client_phone, a.service, b.block_reason
FROM appointments a
JOIN (SELECT date, min(reason) AS block_reason FROM busy_dates
      WHERE date IS NOT NULL AND date >= DATE '2025-03-25' GROUP BY date) b
  ON CAST(a.appointment_date AS DATE) = b.date
WHERE a.appointment_date >= TIMESTAMP '2025-03-25 00:00:00' AND a.status <> 'cancelled'
ORDER BY a.appointment_date, a.id

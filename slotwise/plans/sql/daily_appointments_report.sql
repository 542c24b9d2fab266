-- Thirty-day zero-filled series of bookings created, ending 2025-03-25.
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2025-02-24', DATE '2025-03-26', INTERVAL 1 DAY) t(d)),
per_day AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS appointments
            FROM appointments GROUP BY 1)
SELECT days.date, coalesce(appointments, 0) AS appointments
FROM days LEFT JOIN per_day USING (date) ORDER BY date

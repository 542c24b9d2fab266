-- Days from 2025-03-25 within 60 days that are not Sundays, not full and not blocked.
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-03-25', DATE '2025-05-24', INTERVAL 1 DAY) t(d)),
full_days AS (
  SELECT CAST(appointment_date AS DATE) AS date FROM appointments
  WHERE appointment_date >= TIMESTAMP '2025-03-25 00:00:00' AND status <> 'cancelled'
  GROUP BY 1 HAVING count(*) >= 8)
SELECT date FROM days
WHERE dayofweek(date) <> 0
  AND date NOT IN (SELECT date FROM full_days)
  AND date NOT IN (SELECT date FROM busy_dates)
ORDER BY date

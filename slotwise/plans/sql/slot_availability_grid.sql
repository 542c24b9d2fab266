-- Half-hour slots 09:00-21:00 over 14 days from 2025-03-25 with the reason each is closed.
WITH slots AS (
  SELECT CAST(d AS DATE) + INTERVAL 9 HOUR + (m * INTERVAL 30 MINUTE) AS slot
  FROM range(DATE '2025-03-25', DATE '2025-04-08', INTERVAL 1 DAY) t(d), range(0, 25) u(m)),
full_days AS (
  SELECT CAST(appointment_date AS DATE) AS date FROM appointments
  WHERE appointment_date >= TIMESTAMP '2025-03-25 00:00:00' AND status <> 'cancelled'
  GROUP BY 1 HAVING count(*) >= 8)
SELECT slot, CASE
    WHEN CAST(slot AS DATE) < DATE '2025-03-25' THEN 'past_day'
    WHEN dayofweek(slot) = 0 THEN 'closed_weekday'
    WHEN CAST(slot AS TIME) < TIME '09:00:00' OR CAST(slot AS TIME) > TIME '21:00:00' THEN 'outside_hours'
    WHEN CAST(slot AS DATE) IN (SELECT date FROM full_days) THEN 'fully_booked'
    WHEN CAST(slot AS DATE) IN (SELECT date FROM busy_dates) THEN 'blocked' END AS slot_reason
FROM slots ORDER BY slot

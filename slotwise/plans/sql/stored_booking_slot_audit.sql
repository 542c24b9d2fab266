-- Live stored bookings on Sundays, outside 09:00-21:00, or beyond 8 per day.
WITH lv AS (
  SELECT id, appointment_date,
         row_number() OVER (PARTITION BY CAST(appointment_date AS DATE) ORDER BY created_at, id) AS rn
  FROM appointments WHERE status <> 'cancelled')
SELECT id, appointment_date, CASE
    WHEN dayofweek(appointment_date) = 0 THEN 'closed_weekday'
    WHEN CAST(appointment_date AS TIME) < TIME '09:00:00'
      OR CAST(appointment_date AS TIME) > TIME '21:00:00' THEN 'outside_hours'
    WHEN rn > 8 THEN 'over_capacity' END AS problem
FROM lv
WHERE dayofweek(appointment_date) = 0
   OR CAST(appointment_date AS TIME) < TIME '09:00:00' OR CAST(appointment_date AS TIME) > TIME '21:00:00'
   OR rn > 8

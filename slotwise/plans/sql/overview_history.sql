-- Overview counters at noon of each day from 2025-01-01 to 2025-03-31.
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d))
SELECT date,
  (SELECT count(*) FROM site_visits WHERE CAST(visit_time AS DATE) = days.date) AS visits_today,
  (SELECT count(*) FROM site_visits WHERE visit_time >= days.date - INTERVAL 7 DAY) AS visits_week,
  (SELECT count(*) FROM site_visits) AS total_visits,
  (SELECT count(*) FROM appointments WHERE CAST(created_at AS DATE) = days.date) AS appointments_today,
  (SELECT count(*) FROM appointments) AS total_appointments,
  (SELECT count(DISTINCT lower(strip_accents(rtrim(ip_address)))) FROM site_visits
    WHERE visit_time >= days.date - INTERVAL 7 DAY) AS unique_visitors
FROM days ORDER BY date

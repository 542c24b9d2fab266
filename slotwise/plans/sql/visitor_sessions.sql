-- Daily visits and sessions (no visit by the same visitor in the 30 minutes before), thirty days to 2025-03-25.
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-02-24', DATE '2025-03-26', INTERVAL 1 DAY) t(d)),
v AS (SELECT id, visit_time, lower(strip_accents(rtrim(ip_address))) AS k FROM site_visits
      WHERE visit_time IS NOT NULL),
starts AS (
  SELECT CAST(v.visit_time AS DATE) AS date, count(*) AS sessions FROM v
  WHERE v.k IS NOT NULL AND v.k <> 'unknown' AND NOT EXISTS (
    SELECT 1 FROM v p WHERE p.k = v.k
      AND (p.visit_time < v.visit_time OR (p.visit_time = v.visit_time AND p.id < v.id))
      AND v.visit_time - p.visit_time <= INTERVAL 30 MINUTE)
  GROUP BY 1),
per_day AS (SELECT CAST(visit_time AS DATE) AS date, count(*) AS visits FROM v GROUP BY 1)
SELECT days.date, coalesce(visits, 0) AS visits, coalesce(sessions, 0) AS sessions
FROM days LEFT JOIN per_day USING (date) LEFT JOIN starts USING (date) ORDER BY date

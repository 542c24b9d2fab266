-- Thirty-day zero-filled series of visits and unique visitors ending 2025-03-25.
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(DATE '2025-02-24', DATE '2025-03-26', INTERVAL 1 DAY) t(d)),
per_day AS (
  SELECT CAST(visit_time AS DATE) AS date, count(*) AS visits,
         count(DISTINCT lower(strip_accents(rtrim(ip_address)))) AS unique_visitors
  FROM site_visits WHERE visit_time IS NOT NULL GROUP BY 1)
SELECT days.date, coalesce(visits, 0) AS visits, coalesce(unique_visitors, 0) AS unique_visitors
FROM days LEFT JOIN per_day USING (date) ORDER BY date

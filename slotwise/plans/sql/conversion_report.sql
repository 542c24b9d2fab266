-- Daily visits, unique visitors, bookings created and bookings per visitor, thirty days to 2025-03-25.
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-02-24', DATE '2025-03-26', INTERVAL 1 DAY) t(d)),
v AS (SELECT CAST(visit_time AS DATE) AS date, count(*) AS visits,
             count(DISTINCT lower(strip_accents(rtrim(ip_address)))) AS unique_visitors
      FROM site_visits WHERE visit_time IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS appointments FROM appointments GROUP BY 1)
SELECT days.date, coalesce(visits, 0) AS visits, coalesce(unique_visitors, 0) AS unique_visitors,
       coalesce(appointments, 0) AS appointments,
       CASE WHEN coalesce(unique_visitors, 0) > 0 THEN coalesce(appointments, 0) / unique_visitors END
         AS bookings_per_visitor
FROM days LEFT JOIN v USING (date) LEFT JOIN a USING (date) ORDER BY date

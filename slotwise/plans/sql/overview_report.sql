-- The six overview counters at 2025-03-25 12:00.
SELECT v.visits_today, v.visits_week, v.total_visits, a.appointments_today, a.total_appointments,
       v.unique_visitors
FROM (SELECT count(*) FILTER (WHERE CAST(visit_time AS DATE) = DATE '2025-03-25') AS visits_today,
             count(*) FILTER (WHERE visit_time >= TIMESTAMP '2025-03-18 00:00:00') AS visits_week,
             count(*) AS total_visits,
             count(DISTINCT lower(strip_accents(rtrim(ip_address))))
               FILTER (WHERE visit_time >= TIMESTAMP '2025-03-18 00:00:00') AS unique_visitors
      FROM site_visits) v,
     (SELECT count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-03-25') AS appointments_today,
             count(*) AS total_appointments
      FROM appointments) a

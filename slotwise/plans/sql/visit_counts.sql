-- Visits today, since midnight seven days ago (no upper bound), and in total.
SELECT count(*) FILTER (WHERE CAST(visit_time AS DATE) = DATE '2025-03-25') AS visits_today,
       count(*) FILTER (WHERE visit_time >= TIMESTAMP '2025-03-18 00:00:00') AS visits_week,
       count(*) AS total_visits
FROM site_visits

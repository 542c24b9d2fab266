-- Distinct visitor addresses since midnight seven days ago, case/accent/trailing-space blind.
SELECT count(DISTINCT lower(strip_accents(rtrim(ip_address)))) AS unique_visitors
FROM site_visits WHERE visit_time >= TIMESTAMP '2025-03-18 00:00:00'

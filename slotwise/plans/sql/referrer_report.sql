-- Visits and unique visitors per referring page over the thirty days ending 2025-03-25.
SELECT page_visited, count(*) AS visits, count(DISTINCT lower(strip_accents(rtrim(ip_address)))) AS unique_visitors
FROM site_visits
WHERE visit_time >= TIMESTAMP '2025-02-24 00:00:00' AND visit_time < TIMESTAMP '2025-03-26 00:00:00'
GROUP BY page_visited ORDER BY visits DESC, page_visited NULLS FIRST

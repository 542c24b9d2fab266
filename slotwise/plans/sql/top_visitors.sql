-- The ten addresses with the most visits since 2025-03-18, with first and last visit.
SELECT min(ip_address COLLATE "binary") AS ip_address, count(*) AS visits,
       min(visit_time) AS first_visit, max(visit_time) AS last_visit
FROM site_visits
WHERE visit_time >= TIMESTAMP '2025-03-18 00:00:00' AND ip_address <> 'unknown'
GROUP BY lower(strip_accents(rtrim(ip_address)))
ORDER BY visits DESC, ip_address LIMIT 10

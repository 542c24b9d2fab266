-- Steps from page to page within half an hour; NULL where the visitor left.
WITH seen AS (
    SELECT rtrim(strip_accents(lower(ip_address)), ' ') AS visitor, visit_time, id,
           coalesce(split_part(page_visited, '?', 1), '') AS page
    FROM site_visits
    WHERE ip_address IS NOT NULL AND visit_time IS NOT NULL
), steps AS (
    SELECT page, visit_time, lead(page) OVER w AS following, lead(visit_time) OVER w AS followed_at
    FROM seen
    WINDOW w AS (PARTITION BY visitor ORDER BY visit_time, id)
), named AS (
    SELECT page, CASE WHEN followed_at <= visit_time + INTERVAL 30 MINUTE THEN following END AS next_page FROM steps
)
SELECT page, next_page, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM named GROUP BY page, next_page

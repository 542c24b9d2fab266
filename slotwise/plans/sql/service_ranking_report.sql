-- Bookings per service group (case/accent/trailing-space blind), smallest spelling as label.
SELECT min(service COLLATE "binary") AS service, count(*) AS count
FROM appointments GROUP BY lower(strip_accents(rtrim(service)))
ORDER BY count DESC, service

-- Days from creation to booked day per service group: count, mean, median, 90th percentile, range.
WITH l AS (
  SELECT service, lower(strip_accents(rtrim(service))) AS k,
         date_diff('day', CAST(created_at AS DATE), CAST(appointment_date AS DATE)) AS d
  FROM appointments WHERE appointment_date IS NOT NULL AND created_at IS NOT NULL)
SELECT min(service COLLATE "binary") AS service, count(*) AS bookings, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days,
       min(d) AS min_days, max(d) AS max_days
FROM l GROUP BY k ORDER BY bookings DESC, service

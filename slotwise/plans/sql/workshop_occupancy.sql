-- The most cars present at one moment of each date, and the first such moment.
WITH stays AS (
  SELECT appointment_date AS s, appointment_date + to_minutes(CASE lower(strip_accents(rtrim(service)))
    WHEN 'engine diagnostics' THEN 240 WHEN 'oil and filter change' THEN 60 ELSE 120 END) AS e
  FROM appointments WHERE status <> 'cancelled'),
moments AS (
  SELECT s AS moment FROM stays UNION
  SELECT CAST(CAST(e AS DATE) AS TIMESTAMP) FROM stays WHERE CAST(e AS DATE) > CAST(s AS DATE)),
present AS (SELECT moment, count(*) AS cars FROM moments JOIN stays ON s <= moment AND moment < e GROUP BY moment)
SELECT CAST(moment AS DATE) AS date, max(cars) AS peak_cars, arg_min(moment, (-cars, moment)) AS peak_from FROM present GROUP BY 1

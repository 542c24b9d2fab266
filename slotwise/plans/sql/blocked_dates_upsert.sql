-- Blocked days after the upsert: existing rows win, then the lowest new id.
WITH tagged AS (
  SELECT id, date, reason, created_at, 0 AS src FROM busy_dates
  UNION ALL
  SELECT id, date, reason, created_at, 1 AS src FROM busy_date_additions WHERE date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY src, id) AS rn FROM tagged)
SELECT id, date, reason, created_at FROM ranked WHERE rn = 1

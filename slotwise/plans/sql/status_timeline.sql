-- Periods of unchanged status per booking, from its creation on.
WITH changes AS (
  SELECT DISTINCT c.change_id, c.id, lower(rtrim(c.status, ' ')) AS status, c.changed_at, a.created_at
  FROM appointment_changes c JOIN appointments a ON a.id = c.id
  WHERE c.status IS NULL OR lower(rtrim(c.status, ' ')) IN ('pending', 'confirmed', 'completed', 'cancelled')),
moments AS (
  SELECT id, created_at AS moment, status, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM appointments
  UNION ALL SELECT id, greatest(changed_at, created_at), status, changed_at, change_id FROM changes),
last_at AS (
  SELECT *, row_number() OVER (PARTITION BY id, moment ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) AS rn
  FROM moments),
seen AS (
  SELECT id, moment, status, lag(moment) OVER w AS before_at, lag(status) OVER w AS before FROM last_at WHERE rn = 1
  WINDOW w AS (PARTITION BY id ORDER BY moment))
SELECT id, status, moment AS valid_from, lead(moment) OVER (PARTITION BY id ORDER BY moment) AS valid_to
FROM seen WHERE before_at IS NULL OR status IS DISTINCT FROM before

-- Bookings after folding in every valid status change (last wins; updated_at on real change).
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM appointment_changes),
valid AS (
  SELECT ch.id, ch.change_id, ch.changed_at, lower(rtrim(ch.status)) AS s
  FROM ch JOIN appointments a ON a.id = ch.id
  WHERE ch.status IS NULL
     OR lower(rtrim(ch.status)) IN ('pending', 'confirmed', 'completed', 'cancelled')),
seq AS (
  SELECT v.*, lag(v.s, 1, a.status) OVER (PARTITION BY v.id ORDER BY v.changed_at, v.change_id) AS prev,
         row_number() OVER (PARTITION BY v.id ORDER BY v.changed_at DESC, v.change_id DESC) AS rdesc
  FROM valid v JOIN appointments a ON a.id = v.id),
final AS (SELECT id, s FROM seq WHERE rdesc = 1),
altered AS (
  SELECT id, max_by(changed_at, (changed_at, change_id)) AS at
  FROM seq WHERE s IS DISTINCT FROM prev GROUP BY id)
SELECT a.id, a.client_name, a.client_phone, a.car_brand, a.car_model, a.service, a.appointment_date,
       a.additional_info, CASE WHEN f.id IS NOT NULL THEN f.s ELSE a.status END AS status,
       a.created_at, coalesce(date_trunc('second', al.at), a.updated_at) AS updated_at
FROM appointments a LEFT JOIN final f ON f.id = a.id LEFT JOIN altered al ON al.id = a.id

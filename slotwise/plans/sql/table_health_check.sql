-- Every expected column of the three stored tables: presence, type, rows, NULLs, rule breaks.
SELECT 'appointments' AS table_name, 'id' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE id IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(id IS NULL, false)) + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM appointments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'client_name' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE client_name IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(client_name IS NULL OR length(client_name) > 100, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'client_phone' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE client_phone IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(client_phone IS NULL OR length(client_phone) > 20, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'car_brand' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE car_brand IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(car_brand IS NULL OR length(car_brand) > 50, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'car_model' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE car_model IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(car_model IS NULL OR length(car_model) > 50, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'service' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE service IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(service IS NULL OR length(service) > 100, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_date' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE appointment_date IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(appointment_date IS NULL, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'additional_info' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE additional_info IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(octet_length(encode(additional_info)) > 65535, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'status' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE status IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'completed', 'cancelled'), false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'created_at' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE created_at IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(false, false)) AS violations
UNION ALL
SELECT 'appointments' AS table_name, 'updated_at' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM appointments) AS row_count, (SELECT count(*) FROM appointments WHERE updated_at IS NULL) AS nulls,
  (SELECT count(*) FROM appointments WHERE coalesce(false, false)) AS violations
UNION ALL
SELECT 'site_visits' AS table_name, 'id' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM site_visits) AS row_count, (SELECT count(*) FROM site_visits WHERE id IS NULL) AS nulls,
  (SELECT count(*) FROM site_visits WHERE coalesce(id IS NULL, false)) + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM site_visits WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'site_visits' AS table_name, 'ip_address' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM site_visits) AS row_count, (SELECT count(*) FROM site_visits WHERE ip_address IS NULL) AS nulls,
  (SELECT count(*) FROM site_visits WHERE coalesce(length(ip_address) > 45, false)) AS violations
UNION ALL
SELECT 'site_visits' AS table_name, 'user_agent' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM site_visits) AS row_count, (SELECT count(*) FROM site_visits WHERE user_agent IS NULL) AS nulls,
  (SELECT count(*) FROM site_visits WHERE coalesce(octet_length(encode(user_agent)) > 65535, false)) AS violations
UNION ALL
SELECT 'site_visits' AS table_name, 'page_visited' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM site_visits) AS row_count, (SELECT count(*) FROM site_visits WHERE page_visited IS NULL) AS nulls,
  (SELECT count(*) FROM site_visits WHERE coalesce(length(page_visited) > 500, false)) AS violations
UNION ALL
SELECT 'site_visits' AS table_name, 'visit_time' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM site_visits) AS row_count, (SELECT count(*) FROM site_visits WHERE visit_time IS NULL) AS nulls,
  (SELECT count(*) FROM site_visits WHERE coalesce(false, false)) AS violations
UNION ALL
SELECT 'site_visits' AS table_name, 'created_at' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM site_visits) AS row_count, (SELECT count(*) FROM site_visits WHERE created_at IS NULL) AS nulls,
  (SELECT count(*) FROM site_visits WHERE coalesce(false, false)) AS violations
UNION ALL
SELECT 'busy_dates' AS table_name, 'id' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM busy_dates) AS row_count, (SELECT count(*) FROM busy_dates WHERE id IS NULL) AS nulls,
  (SELECT count(*) FROM busy_dates WHERE coalesce(id IS NULL, false)) + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM busy_dates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'busy_dates' AS table_name, 'date' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM busy_dates) AS row_count, (SELECT count(*) FROM busy_dates WHERE date IS NULL) AS nulls,
  (SELECT count(*) FROM busy_dates WHERE coalesce(date IS NULL, false)) + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM busy_dates WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'busy_dates' AS table_name, 'reason' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM busy_dates) AS row_count, (SELECT count(*) FROM busy_dates WHERE reason IS NULL) AS nulls,
  (SELECT count(*) FROM busy_dates WHERE coalesce(length(reason) > 200, false)) AS violations
UNION ALL
SELECT 'busy_dates' AS table_name, 'created_at' AS column_name, true AS present, true AS type_ok,
  (SELECT count(*) FROM busy_dates) AS row_count, (SELECT count(*) FROM busy_dates WHERE created_at IS NULL) AS nulls,
  (SELECT count(*) FROM busy_dates WHERE coalesce(false, false)) AS violations

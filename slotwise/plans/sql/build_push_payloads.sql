-- Push payload per booking created since 2025-03-20, timestamp of 2025-03-25 12:00 UTC.
SELECT id, json_object(
  'title', 'New booking',
  'body', coalesce(client_name, '') || ' - ' || coalesce(service, ''),
  'icon', '/icons/icon-192x192.png', 'badge', '/icons/badge-72x72.png', 'image', '/icons/icon-512x512.png',
  'vibrate', [200, 100, 200],
  'data', json_object('url', '/admin.php', 'appointment_id', id,
                      'timestamp', epoch(TIMESTAMP '2025-03-25 12:00:00')::BIGINT),
  'actions', [json_object('action', 'open', 'title', 'Open', 'icon', '/icons/check.png'),
              json_object('action', 'close', 'title', 'Close', 'icon', '/icons/close.png')]) AS payload
FROM appointments WHERE created_at >= TIMESTAMP '2025-03-20 00:00:00'

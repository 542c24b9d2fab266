-- Delivery URL and body per new booking and active subscription; relay endpoints get an envelope.
WITH p AS (
  SELECT id, client_name, service, json_object(
    'title', 'New booking',
    'body', coalesce(client_name, '') || ' - ' || coalesce(service, ''),
    'icon', '/icons/icon-192x192.png', 'badge', '/icons/badge-72x72.png', 'image', '/icons/icon-512x512.png',
    'vibrate', [200, 100, 200],
    'data', json_object('url', '/admin.php', 'appointment_id', id,
                        'timestamp', epoch(TIMESTAMP '2025-03-25 12:00:00')::BIGINT),
    'actions', [json_object('action', 'open', 'title', 'Open', 'icon', '/icons/check.png'),
                json_object('action', 'close', 'title', 'Close', 'icon', '/icons/close.png')])::VARCHAR AS payload
  FROM appointments WHERE created_at >= TIMESTAMP '2025-03-20 00:00:00')
SELECT p.id, s.endpoint,
  CASE WHEN contains(s.endpoint, 'https://relay.push.example') THEN 'https://relay.push.example/send'
       ELSE s.endpoint END AS url,
  CASE WHEN contains(s.endpoint, 'https://relay.push.example') THEN json_object(
         'to', s.endpoint,
         'notification', json_object('title', 'New booking',
                                     'body', coalesce(p.client_name, '') || ' - ' || coalesce(p.service, ''),
                                     'icon', '/icons/icon-192x192.png', 'click_action', '/admin.php'),
         'data', json_object('url', '/admin.php', 'payload', p.payload))::VARCHAR
       ELSE p.payload END AS request_body,
  60 AS ttl
FROM p, push_subscriptions s WHERE s.active = 1

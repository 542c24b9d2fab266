-- Routed test messages: each admin test request with all of that admin's subscriptions.
WITH p AS (
  SELECT r.request_id, s.endpoint, coalesce(r.title, 'Test notification') AS title,
         coalesce(r.body, 'This is a test push notification.') AS body
  FROM test_push_requests r JOIN push_subscriptions s ON s.admin_id = r.admin_id),
q AS (
  SELECT *, json_object('title', title, 'body', body, 'icon', '/icons/icon-192x192.png',
                        'data', json_object('url', '/admin.php'))::VARCHAR AS payload FROM p)
SELECT request_id, endpoint, payload,
  CASE WHEN contains(endpoint, 'https://relay.push.example') THEN 'https://relay.push.example/send'
       ELSE endpoint END AS url,
  CASE WHEN contains(endpoint, 'https://relay.push.example') THEN json_object(
         'to', endpoint,
         'notification', json_object('title', title, 'body', body, 'icon', '/icons/icon-192x192.png',
                                     'click_action', '/admin.php'),
         'data', json_object('url', '/admin.php', 'payload', payload))::VARCHAR
       ELSE payload END AS request_body,
  60 AS ttl
FROM q

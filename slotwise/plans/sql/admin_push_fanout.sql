-- Each admin test request with every subscription of that admin, with default texts.
SELECT r.request_id, s.endpoint,
       json_object('title', coalesce(r.title, 'Test notification'),
                   'body', coalesce(r.body, 'This is a test push notification.'),
                   'icon', '/icons/icon-192x192.png', 'data', json_object('url', '/admin.php')) AS payload
FROM test_push_requests r JOIN push_subscriptions s ON s.admin_id = r.admin_id

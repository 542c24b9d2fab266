-- Each booking created since 2025-03-20 with every active subscription.
SELECT a.id, s.endpoint, s.p256dh, s.auth
FROM appointments a, push_subscriptions s
WHERE a.created_at >= TIMESTAMP '2025-03-20 00:00:00' AND s.active = 1

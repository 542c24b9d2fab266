-- Subscriptions whose active flag is exactly 1.
SELECT endpoint, p256dh, auth FROM push_subscriptions WHERE active = 1

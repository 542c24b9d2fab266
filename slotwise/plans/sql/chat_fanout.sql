-- One chat alert per booking created since 2025-03-20 and chat recipient.
SELECT a.id, r.chat_id, 'New booking' AS text, 'Markdown' AS parse_mode, true AS disable_web_page_preview
FROM appointments a, chat_recipients r
WHERE a.created_at >= TIMESTAMP '2025-03-20 00:00:00'

-- Each change of the feed once.
SELECT * EXCLUDE (payload, received_at, is_change) FROM feed_messages
WHERE is_change
QUALIFY row_number() OVER (PARTITION BY topic, row_key, lsn ORDER BY message_id DESC) = 1

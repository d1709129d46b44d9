SELECT * FROM feed_changes
QUALIFY row_number() OVER (PARTITION BY topic, row_key ORDER BY lsn DESC) = 1 AND op <> 'd'

"""Silver and gold tables, maintained by full rebuilds or incremental merges."""

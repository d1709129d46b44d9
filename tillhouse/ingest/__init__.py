"""Source extracts and retention for the bronze layer."""

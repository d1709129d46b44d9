"""Pipeline monitoring: the run ledger, watermarks and reports on both."""

"""Data quality: contracts on incoming rows, declarative table tests, and audits."""

"""Column expressions shared by the jobs: exact arithmetic, UTC time and strict parsing."""

"""Pipelines that orchestrate the jobs: the daily run with quality gates, the full refresh and the incremental run."""

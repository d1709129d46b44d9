"""Readers for the shop's raw data, and storage for pipeline outputs."""

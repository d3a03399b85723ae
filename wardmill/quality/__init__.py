"""Data tests, freshness checks and audits of the raw tables."""

"""Stored tables that are updated incrementally by merging incoming batches."""

"""Pipelines that run several jobs in dependency order."""

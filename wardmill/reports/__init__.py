"""Operational reports on volumes, hospital flow and providers."""

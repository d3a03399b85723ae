"""Longitudinal patient cohort studies."""

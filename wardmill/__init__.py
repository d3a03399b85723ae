"""Wardmill: Spark pipelines for a hospital substance use registry, from raw extracts to studies."""

__version__ = "0.1.0"

"""Analyst-facing data marts: appointments, clinic populations and patients."""

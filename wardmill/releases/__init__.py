"""De-identification and disclosure control for tables shared outside the hospital."""

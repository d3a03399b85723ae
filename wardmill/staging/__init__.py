"""Row-level cleaning and classification of the raw tables."""

"""Helpers for cleaning string columns and parsing delimited lists."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    format_string,
    split,
    transform,
    translate,
    trim,
    when,
)

# Strings that represent a missing value in source files.
MISSING_MARKERS = ("", "NA", "N/A", "NULL")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def split_comma_separated(text: Column) -> Column:
    """Split a comma-separated list into an array of trimmed, non-empty items."""
    return array_remove(transform(split(text, ","), lambda item: trim(item)), "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of ``text`` matches the regex. Unlike ``$``, reject a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros. Unlike ``lpad``, this never truncates a longer number."""
    return when(number.isNotNull(), format_string(f"%0{width}d", number))


def yes_no(condition: Column) -> Column:
    """Return ``'y'`` where the condition is true and ``'n'`` where it is false or null."""
    return when(condition, "y").otherwise("n")

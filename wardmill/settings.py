"""Default dates for jobs. Transformations never read the system clock."""

from datetime import date

# The reporting date of the current data release.
RUN_DATE = date(2024, 6, 30)

# The earliest year for which the registry retains encounters, orders and scores.
FIRST_YEAR = 2012

# The last date covered by the death index search.
DEATH_INDEX_END = date(2023, 12, 31)

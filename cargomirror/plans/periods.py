"""Default cutoff dates for jobs that split history into two periods."""

from datetime import date

YEAR_START = date(2024, 1, 1)
MID_YEAR = date(2024, 7, 1)

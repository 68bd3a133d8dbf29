"""Default date parameters for the queries."""

from datetime import date

FIRST_DAY = date(2023, 4, 10)
DAY = date(2023, 4, 28)
RUN_DATE = date(2023, 4, 29)
LAST_WEEK_START = date(2023, 5, 1)
LAST_DAY = date(2023, 5, 7)

"""Date arithmetic in calendar months and years."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, year

WEEK_DAYS = 7
YEAR_DAYS = 365
YEAR_MONTHS = 12


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, for use in month differences and window range frames."""
    return year(date_col) * 12 + month(date_col)


def years_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of calendar years from `date_col` to `as_of`, ignoring month and day."""
    return lit(as_of.year) - year(date_col)

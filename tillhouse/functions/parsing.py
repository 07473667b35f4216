"""Parse manually entered text into typed values. Invalid input returns null and never fails a job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lower,
    regexp_replace,
    substring_index,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

# Digits with an optional decimal point in any position: 3, 3., 3.5 or .5.
_DIGITS = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_NON_NUMERIC_PATTERN = r"[^0-9.\-]"


def clean_text(text: Column) -> Column:
    """Trim spaces and lowercase the text. Tabs, inner spaces and accents are preserved."""
    return lower(trim(text))


def is_year_first(text: Column) -> Column:
    """Check whether the text exactly matches the pattern yyyy-MM-dd."""
    return text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z")


def is_day_first(text: Column) -> Column:
    """Check whether the text exactly matches the pattern dd-MM-yyyy."""
    return text.rlike(r"^\d\d-\d\d-(?!0000)\d{4}\z")


def parse_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a date as yyyy-MM-dd, dd-MM-yyyy or one of `other_formats`, returning null otherwise.

    The two common formats are detected by regex and cast. That is about three times faster than
    trying each format in turn, where every failed attempt throws an exception inside the JVM.
    """
    day_first_as_iso = concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    iso_text = when(is_year_first(text), text).when(
        is_day_first(text), day_first_as_iso
    )
    return coalesce(
        iso_text.try_cast("date"), *[try_to_date(text, fmt) for fmt in other_formats]
    )


def has_non_numeric_characters(text: Column) -> Column:
    """Check whether the text contains characters that `extract_number` would strip."""
    return text.rlike(_NON_NUMERIC_PATTERN)


def extract_number(text: Column, data_type: NumericType) -> Column:
    """Extract a signed number from text such as '-3 pcs' or '$1,122.99'.

    Integer types truncate the fraction and decimal types round half away from zero. Returns null
    if the digits don't form a single number ('1-2') or overflow the type.
    """
    number = regexp_replace(text, _NON_NUMERIC_PATTERN, "")
    well_formed = number.rlike(rf"^-?{_DIGITS}\z")
    if not isinstance(data_type, IntegralType):
        return when(well_formed, number.try_cast(data_type))
    # Most values are already clean, so the first branch is a fast path that skips the regex replacements.
    integer_part = when(
        text.rlike(r"^-?\d++(?:\.\d*+)?\z"), substring_index(text, ".", 1)
    ).when(well_formed, regexp_replace(substring_index(number, ".", 1), r"^-?\z", "0"))
    return integer_part.try_cast(data_type)


def safe_cast(text: Column, data_type: DataType) -> Column:
    """Cast text without cleaning it: '3.0' and '1e2' parse as numbers, '3 pcs' and 'NaN' become null."""
    if not isinstance(data_type, NumericType):
        return text.try_cast(data_type)
    number = when(text.rlike(rf"^ *+[+-]?{_DIGITS}(?:[eE][+-]?\d++)? *+\z"), text)
    as_double = number.cast("double")
    source = as_double if isinstance(data_type, IntegralType) else number
    return when(F.abs(as_double) < float("inf"), source.try_cast(data_type))

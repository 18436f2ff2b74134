"""Strict parsing of the feed's text fields. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_DECIMAL_PATTERN = r"\A *-?\d+(?:\.\d+)? *\z"
_MISSING_PRICE_MARKERS = ("", "NaN")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ss`` timestamp followed by ``Z`` or an offset such as ``+02:00``."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as ``-3.5``, optionally space-padded. Exponents, commas and units are rejected."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_missing_price(text: Column) -> Column:
    """Check whether the source reported the price as missing, as opposed to sending a malformed value."""
    return text.isNull() | F.trim(text).isin(*_MISSING_PRICE_MARKERS)

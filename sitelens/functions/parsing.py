"""Parsing and text normalisation of scraped listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
# Thousands separators, words, 'NaN' and exponents are rejected (try_cast alone accepts some).
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def plain_decimal(col: Column | str) -> Column:
    """Parse text as a plain decimal double; anything else becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def full_address(address: Column | str, city: Column | str, region: str = "BC") -> Column:
    """``<address>, <city>, <region>``; null when either part is null."""
    a = F.col(address) if isinstance(address, str) else address
    c = F.col(city) if isinstance(city, str) else city
    return F.concat(a, F.lit(", "), c, F.lit(f", {region}"))


def first_token(col: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, stripped of surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.substring_index(c, sep, 1))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))

"""Lenient parsers for text fields of landed files: times, measures and money.

Every parser returns NULL (or 0 for money) instead of failing, so one bad value never
drops or fails a row. Formats are checked with an anchored pattern first and then cast,
which also rejects impossible dates such as 30 February or 0000-00-00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, nothing around it.
ORDER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# yyyy-MM-dd, then T or a space, then HH:mm with optional :ss.
WEATHER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?\z"
# yyyy-MM-ddTHH:mm, the forecast API's hourly time format.
FORECAST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"
# A decimal number with optional sign and '.' as the decimal point.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# A whole number with an optional leading minus.
WHOLE_PATTERN = r"^-?\d+\z"


def _checked_time(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_order_time(text: Column) -> Column:
    """Sales order time: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, else NULL.

    Day-first dates, junk, empty text and impossible dates give NULL.
    """
    return _checked_time(text, ORDER_TIME_PATTERN)


def parse_weather_time(text: Column) -> Column:
    """Time field of a weather file, outer spaces removed; minutes with optional seconds."""
    return _checked_time(F.trim(text), WEATHER_TIME_PATTERN)


def parse_clock_time(text: Column) -> Column:
    """Hourly time of a forecast payload, ``yyyy-MM-ddTHH:mm``."""
    return _checked_time(text, FORECAST_TIME_PATTERN)


def parse_decimal(text: Column) -> Column:
    """A measure written as text: double when it is a plain decimal number, else NULL.

    ``abc``, ``NaN``, ``-``, empty text and a decimal comma (``24,6``) all give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def clean_amount(text: Column) -> Column:
    """Money as whole rupiah: drop every ``.`` and ``,``, read a whole number, else 0.

    ``22.000`` -> 22000, ``-5.000`` -> -5000, ``22.000,50`` -> 2200050,
    ``Rp 22.000`` -> 0, ``-`` -> 0, empty or NULL -> 0.
    """
    digits = F.translate(text, ".,", "")
    return F.coalesce(F.when(digits.rlike(WHOLE_PATTERN), digits.try_cast("bigint")), F.lit(0).cast("bigint"))


def column_names(cells: Column) -> Column:
    """The cells of a header as names, trimmed of outer white space (and of a byte order mark) and lower-cased."""
    return F.transform(cells, lambda name: F.lower(F.regexp_replace(name, r"^[\s\x{FEFF}]+|\s+$", "")))


def header_names(header: Column) -> Column:
    """Split a semicolon header line into names, trimmed of outer white space and lower-cased."""
    return column_names(F.split(header, ";"))


def amount_column_choice(names: Column) -> Column:
    """The revenue column a file uses: ``net amount`` when present, else ``total amount``."""
    return (
        F.when(F.array_contains(names, "net amount"), F.lit("net amount"))
        .when(F.array_contains(names, "total amount"), F.lit("total amount"))
    )


def iso_minute(ts: Column) -> Column:
    """A time as ``yyyy-MM-ddTHH:mm`` text."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm")


def iso_date(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(date, "yyyy-MM-dd")

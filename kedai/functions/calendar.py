"""Calendar column expressions: day names, weekend and holiday flags, notes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kedai.schemas import DAY_NAMES, LEAVE_DAY_MARKER, WEEKEND_DAYS


def day_name(date: Column, names: Sequence[str] = DAY_NAMES) -> Column:
    """Day name of a date, Monday first (``F.weekday`` numbers Monday as 0)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(date) + 1)


def is_weekend(date: Column, days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """True when the date falls on one of ``days`` (Monday = 0); Friday to Sunday by default."""
    return F.weekday(date).isin(*days)


def is_leave_day(holiday_name: Column, marker: str = LEAVE_DAY_MARKER) -> Column:
    """Collective leave day: the holiday name contains the marker (case-sensitive); false if unlisted."""
    return F.coalesce(holiday_name.contains(marker), F.lit(False))


def day_note(holiday_name: Column, weekend: Column, name_of_day: Column) -> Column:
    """The holiday name, else ``Akhir Pekan (<day>)`` on a weekend, else the empty string."""
    return (
        F.when(holiday_name.isNotNull(), holiday_name)
        .when(weekend, F.concat(F.lit("Akhir Pekan ("), name_of_day, F.lit(")")))
        .otherwise(F.lit(""))
    )


def day_type(weekend: Column) -> Column:
    """``Weekend`` when the weekend flag is true, otherwise (false or unknown) ``Weekday``."""
    return F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def monday_of(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))

"""Weather column expressions: code decoding, hour windows, rounding and buckets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kedai.schemas import AFTERNOON_HOURS, UNKNOWN_WEATHER, WEATHER_CODES


def _code_map(codes: Mapping[int, tuple[str, str]], index: int) -> Column:
    pairs = []
    for code, labels in sorted(codes.items()):
        pairs += [F.lit(code), F.lit(labels[index])]
    return F.create_map(*pairs)


def decode_condition(code: Column, codes: Mapping[int, tuple[str, str]] = WEATHER_CODES) -> Column:
    """Coarse label (``kondisi``) of a weather code; ``Unknown`` for other codes and NULL."""
    return F.coalesce(F.try_element_at(_code_map(codes, 0), code), F.lit(UNKNOWN_WEATHER[0]))


def decode_description(code: Column, codes: Mapping[int, tuple[str, str]] = WEATHER_CODES) -> Column:
    """Fine label (``deskripsi``) of a weather code; ``Tidak Diketahui`` for other codes and NULL."""
    return F.coalesce(F.try_element_at(_code_map(codes, 1), code), F.lit(UNKNOWN_WEATHER[1]))


def within_hours(ts: Column, hours: tuple[int, int] = AFTERNOON_HOURS) -> Column:
    """True for times whose hour of day lies in ``hours`` inclusive (14:00:00 to 23:59:59)."""
    return ts.isNotNull() & F.hour(ts).between(*hours)


def to_decimal6(x: Column) -> Column:
    """A measure taken to 6 decimal places; NaN and infinities become NULL."""
    return F.when(~F.isnan(x), x).try_cast("decimal(28,6)")


def rounded_mean(x: Column) -> Column:
    """Mean of non-null values, computed in decimal and rounded to 2 places (halves away from zero)."""
    return F.round(F.avg(to_decimal6(x)), 2).cast("double")


def rounded_sum(x: Column) -> Column:
    """Sum of non-null values, computed in decimal and rounded to 2 places; NULL if all are NULL."""
    return F.round(F.sum(to_decimal6(x)), 2).cast("double")


def rain_bucket(total_rain: Column, null_as_unknown: bool = False) -> Column:
    """``kategori_hujan`` of a rounded daily rain total; a missing total counts as heavy rain,
    or gives NULL with ``null_as_unknown``."""
    bucket = (
        F.when(total_rain == 0, F.lit("Tidak Hujan"))
        .when(total_rain <= 2, F.lit("Hujan Ringan"))
        .when(total_rain <= 5, F.lit("Hujan Sedang"))
        .otherwise(F.lit("Hujan Lebat"))
    )
    return F.when(total_rain.isNotNull(), bucket) if null_as_unknown else bucket


def temperature_bucket(mean_temp: Column, null_as_unknown: bool = False) -> Column:
    """``kategori_suhu`` of a rounded afternoon mean temperature; a missing one counts as hot,
    or gives NULL with ``null_as_unknown``.

    ``Hangat`` (26 to 27 inclusive) sits below ``Normal`` (above 27 up to 28).
    """
    bucket = (
        F.when(mean_temp < 26, F.lit("Dingin"))
        .when(mean_temp.between(26, 27), F.lit("Hangat"))
        .when(mean_temp <= 28, F.lit("Normal"))
        .otherwise(F.lit("Panas"))
    )
    return F.when(mean_temp.isNotNull(), bucket) if null_as_unknown else bucket


def whole_mean(x: Column) -> Column:
    """Mean of whole numbers from their exact integer sum and count (NULL when there are none),
    so the result does not depend on the order rows were added in."""
    return F.sum(x) / F.count(x)

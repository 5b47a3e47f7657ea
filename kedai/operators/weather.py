"""Weather operators: forecast payload flattening and the daily afternoon summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.functions.parsing import parse_clock_time
from kedai.functions.weather import (
    decode_condition, decode_description, rounded_mean, rounded_sum, within_hours,
)
from kedai.schemas import AFTERNOON_HOURS, FORECAST_FIELDS, FORECAST_HOURLY, HOURLY_COLUMNS, WEATHER_CODES

ARRAY_FIELDS: tuple[str, ...] = tuple(f.name for f in FORECAST_HOURLY.fields)


def payload_problem(hourly: Column) -> Column:
    """Why a payload's hourly arrays cannot be used, or NULL when they can.

    ``hourly_kosong``: no hourly object; ``array_hilang``: an array is missing;
    ``panjang_tidak_sama``: the arrays differ in length.
    """
    arrays = [hourly.getField(name) for name in ARRAY_FIELDS]
    any_missing = F.lit(False)
    for a in arrays:
        any_missing = any_missing | a.isNull()
    uneven = F.lit(False)
    for a in arrays[1:]:
        uneven = uneven | (F.size(a) != F.size(arrays[0]))
    return (F.when(hourly.isNull(), F.lit("hourly_kosong"))
            .when(any_missing, F.lit("array_hilang"))
            .when(uneven, F.lit("panjang_tidak_sama")))


def explode_hourly(payloads: DataFrame, carry: Sequence[str], hourly_col: str = "hourly",
                   codes: Mapping[int, tuple[str, str]] = WEATHER_CODES, position: str | None = None) -> DataFrame:
    """One labelled row per array position of each usable payload.

    Carries the ``carry`` columns, adds the ten hourly-table columns and ``weather_code``.
    Payloads with a problem (:func:`payload_problem`) give no rows. ``codes`` maps weather
    codes to (kondisi, deskripsi); other codes decode as unknown. ``position`` names a column for the array position.
    """
    hourly = F.col(hourly_col)
    usable = payloads.where(payload_problem(hourly).isNull())
    arrays = [hourly.getField(name).alias(name) for name in ARRAY_FIELDS]
    if position:
        arrays.append(F.sequence(F.lit(1), F.size(arrays[0])).alias(position))
        usable = usable.where(F.size(arrays[0]) > 0)
    zipped = F.arrays_zip(*arrays)
    rows = usable.select(*carry, F.inline(zipped))
    measures = [F.col(src).alias(dst) for src, dst in FORECAST_FIELDS.items() if src != "time"]
    return rows.select(
        *carry,
        parse_clock_time(F.col("time")).alias("waktu"),
        *measures,
        decode_condition(F.col("weather_code"), codes).alias("kondisi"),
        decode_description(F.col("weather_code"), codes).alias("deskripsi"),
        F.col("weather_code"),
        *([position] if position else []),
    )


def hourly_columns(df: DataFrame) -> DataFrame:
    """Just the ten hourly weather table columns, in table order."""
    return df.select(*HOURLY_COLUMNS)


def daily_weather(hourly: DataFrame, keys: Sequence[str] = ("kota",),
                  hours: tuple[int, int] = AFTERNOON_HOURS) -> DataFrame:
    """Daily afternoon weather per (keys, tanggal): five rounded means, a rounded rain total,
    and the most frequent coarse and fine labels (ties to the smallest, NULLs ignored).

    Every input row counts, copies included. One shuffle on (keys, date), with partial
    aggregation before it.
    """
    kept = hourly.where(within_hours(F.col("waktu"), hours))
    return kept.groupBy(*keys, F.to_date("waktu").alias("tanggal")).agg(
        rounded_mean(F.col("suhu")).alias("avg_suhu"),
        rounded_mean(F.col("suhu_terasa")).alias("avg_suhu_terasa"),
        rounded_mean(F.col("kelembapan")).alias("avg_kelembapan"),
        rounded_mean(F.col("kecepatan_angin")).alias("avg_angin"),
        rounded_sum(F.col("curah_hujan")).alias("total_hujan"),
        rounded_mean(F.col("cloudiness")).alias("avg_cloudiness"),
        F.mode(F.col("kondisi"), True).alias("kondisi_dominan"),
        F.mode(F.col("deskripsi"), True).alias("deskripsi_dominan"),
    )

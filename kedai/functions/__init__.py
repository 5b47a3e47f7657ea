"""Column expressions: parsing, cleaning, calendar flags, weather labels and buckets.

Every function here takes and returns :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from kedai.functions.calendar import day_name, day_note, day_type, is_leave_day, is_weekend, monday_of
from kedai.functions.parsing import (
    amount_column_choice, clean_amount, header_names, iso_date, iso_minute, parse_clock_time, parse_decimal,
    parse_order_time, parse_weather_time,
)
from kedai.functions.weather import (
    decode_condition, decode_description, rain_bucket, rounded_mean, rounded_sum, temperature_bucket,
    to_decimal6, whole_mean, within_hours,
)

__all__ = [
    "amount_column_choice", "clean_amount", "day_name", "day_note", "day_type", "decode_condition",
    "decode_description", "header_names", "iso_date", "iso_minute", "is_leave_day", "is_weekend", "monday_of", "parse_clock_time",
    "parse_decimal", "parse_order_time", "parse_weather_time", "rain_bucket", "rounded_mean",
    "rounded_sum", "temperature_bucket", "to_decimal6", "whole_mean", "within_hours",
]

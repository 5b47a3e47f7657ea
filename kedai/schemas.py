"""Table schemas and the fixed lookup values the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# Weather codes (WMO) the forecast decoder knows: code -> (kondisi, deskripsi).
WEATHER_CODES: dict[int, tuple[str, str]] = {
    0: ("Clear", "Cerah"),
    1: ("Clouds", "Sebagian Berawan"),
    2: ("Clouds", "Berawan"),
    3: ("Clouds", "Mendung"),
    45: ("Fog", "Berkabut"),
    48: ("Fog", "Kabut"),
    51: ("Drizzle", "Gerimis"),
    61: ("Rain", "Hujan Ringan"),
    63: ("Rain", "Hujan Sedang"),
    65: ("Rain", "Hujan Lebat"),
    80: ("Rain", "Hujan Lokal"),
    95: ("Thunderstorm", "Badai Petir"),
}
# Labels for any other code, or a missing one.
UNKNOWN_WEATHER: tuple[str, str] = ("Unknown", "Tidak Diketahui")

# Indonesian day names, Monday first.
DAY_NAMES: tuple[str, ...] = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")

# Weekend days as weekday numbers (Monday = 0): Friday, Saturday and Sunday.
WEEKEND_DAYS: tuple[int, ...] = (4, 5, 6)

# Marker in a holiday name that makes it a collective leave day (case-sensitive).
LEAVE_DAY_MARKER = "Cuti Bersama"

# Forecast payload field -> hourly table column.
FORECAST_FIELDS: dict[str, str] = {
    "time": "waktu",
    "temperature_2m": "suhu",
    "apparent_temperature": "suhu_terasa",
    "relative_humidity_2m": "kelembapan",
    "wind_speed_10m": "kecepatan_angin",
    "precipitation": "curah_hujan",
    "cloud_cover": "cloudiness",
}

# Forecast hours covered by one fetch: from 00:00 of the fetch date for this many days.
FORECAST_DAYS = 15

# Hours of the day (inclusive) that the daily weather summary looks at.
AFTERNOON_HOURS: tuple[int, int] = (14, 23)

# Column limits of the calendar table (characters).
CALENDAR_DAY_NAME_MAX = 10
CALENDAR_NOTE_MAX = 100

WEATHER_MEASURES: tuple[str, ...] = (
    "suhu", "suhu_terasa", "kelembapan", "kecepatan_angin", "curah_hujan", "cloudiness",
)

HOURLY_COLUMNS: tuple[str, ...] = (
    "waktu", "kota", "suhu", "suhu_terasa", "kelembapan", "kondisi", "deskripsi",
    "kecepatan_angin", "curah_hujan", "cloudiness",
)

HOURLY_WEATHER = T.StructType([
    T.StructField("waktu", T.TimestampNTZType()),
    T.StructField("kota", T.StringType()),
    T.StructField("suhu", T.DoubleType()),
    T.StructField("suhu_terasa", T.DoubleType()),
    T.StructField("kelembapan", T.DoubleType()),
    T.StructField("kondisi", T.StringType()),
    T.StructField("deskripsi", T.StringType()),
    T.StructField("kecepatan_angin", T.DoubleType()),
    T.StructField("curah_hujan", T.DoubleType()),
    T.StructField("cloudiness", T.DoubleType()),
])

DAILY_REVENUE = T.StructType([
    T.StructField("tanggal", T.DateType()),
    T.StructField("kota", T.StringType()),
    T.StructField("total_pendapatan", T.LongType()),
])

CALENDAR_COLUMNS: tuple[str, ...] = (
    "tanggal", "nama_hari", "is_libur", "is_weekend", "is_libur_nasional",
    "is_cuti_bersama", "keterangan",
)

CALENDAR = T.StructType([
    T.StructField("tanggal", T.DateType()),
    T.StructField("nama_hari", T.StringType()),
    T.StructField("is_libur", T.BooleanType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_libur_nasional", T.BooleanType()),
    T.StructField("is_cuti_bersama", T.BooleanType()),
    T.StructField("keterangan", T.StringType()),
])

CALENDAR_TABLE = T.StructType([T.StructField("id", T.LongType())] + CALENDAR.fields)

FORECAST_HOURLY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    T.StructField("apparent_temperature", T.ArrayType(T.DoubleType())),
    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
    T.StructField("weather_code", T.ArrayType(T.IntegerType())),
    T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    T.StructField("cloud_cover", T.ArrayType(T.DoubleType())),
])

# Schema of one raw forecast response body; numbers are read as double and
# weather codes are narrowed to int after parsing.
FORECAST_BODY = T.StructType([
    T.StructField("hourly", T.StructType([
        T.StructField(f.name, T.ArrayType(T.DoubleType()) if f.name != "time" else f.dataType)
        for f in FORECAST_HOURLY.fields
    ])),
])

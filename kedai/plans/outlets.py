"""Checks over all outlets: names that no join will find, and weather for outlets without readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.plans.weather import DAILY_WEATHER_COLUMNS, DAILY_WEATHER_SQL_BODY, daily_weather_summary
from kedai.sources.tables import read_table

#: Tables whose column ``kota`` names an outlet.
NAMED_TABLES = ("cuaca_historis", "cuaca_berkas", "riwayat_muat_cuaca", "prakiraan_cuaca", "prakiraan_mentah", "ekspor_penjualan",
                "pendapatan_harian")
EARTH_RADIUS_KM = 6371.0


def _loosely(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))


def unknown_names(tables: dict[str, DataFrame], outlets: DataFrame) -> DataFrame:
    """Per table, the outlet names that the outlet list lacks, how many rows have them, and the name that was likely meant.

    Names are counted per table before anything is joined, so only distinct names are shuffled.
    """
    names = reduce(DataFrame.unionByName, (
        df.groupBy("kota").agg(F.count(F.lit(1)).alias("baris")).select(F.lit(table).alias("tabel"), "kota", "baris")
        for table, df in tables.items()))
    similar = outlets.groupBy(_loosely(F.col("kota")).alias("_loosely")).agg(F.min("kota").alias("saran"))
    return (names.join(outlets.select("kota").distinct(), "kota", "left_anti")
            .withColumn("_loosely", _loosely(F.col("kota"))).join(similar, "_loosely", "left")
            .select("tabel", "kota", "baris", "saran"))


def outlet_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet names in any table that the outlet list lacks; such rows silently drop out of the reports."""
    return unknown_names({t: read_table(spark, data_dir, t, ["kota"]) for t in NAMED_TABLES}, read_table(spark, data_dir, "lokasi"))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def fill_weather_gaps(daily: DataFrame, outlets: DataFrame) -> DataFrame:
    """Daily weather with a row for every located outlet on every day that any located outlet has weather.

    Days without a mean temperature or a rain total are taken from the nearest outlet that has both (``kota_sumber``,
    ``jarak_km``). Filled days never serve as a source; outlets without valid coordinates neither give nor receive weather.
    """
    values = [c for c in DAILY_WEATHER_COLUMNS if c not in ("kota", "tanggal")]
    usable = daily.where(F.col("avg_suhu").isNotNull() & F.col("total_hujan").isNotNull())
    located = outlets.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).groupBy("kota").agg(
        F.min_by(F.struct("latitude", "longitude"), "site_id").alias("_at"))
    sources = usable.join(located, "kota").select(F.col("kota").alias("kota_sumber"), "tanggal", F.col("_at").alias("_from"))
    # Every outlet is wanted on every day, so this product is the size of the result.
    wanted = located.crossJoin(F.broadcast(sources.select("tanggal").distinct()))
    missing = wanted.join(usable.select("kota", "tanggal"), ["kota", "tanggal"], "left_anti")
    distance = distance_km(F.col("_at.latitude"), F.col("_at.longitude"), F.col("_from.latitude"), F.col("_from.longitude"))
    nearest = missing.join(sources, "tanggal").groupBy("kota", "tanggal").agg(
        F.min(F.struct(distance.alias("jarak_km"), "kota_sumber")).alias("n")).select("kota", "tanggal", "n.kota_sumber", "n.jarak_km")
    filled = nearest.join(usable.select(F.col("kota").alias("kota_sumber"), "tanggal", *values), ["kota_sumber", "tanggal"])
    own = usable.select(*DAILY_WEATHER_COLUMNS, F.col("kota").alias("kota_sumber"), F.lit(0.0).alias("jarak_km"))
    return own.unionByName(filled)


def daily_weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily weather for every outlet, missing days taken from the nearest outlet."""
    return fill_weather_gaps(daily_weather_summary(spark, data_dir, register=False), read_table(spark, data_dir, "lokasi"))


# -- reference SQL (DuckDB) for tests ------------------------------------------------

OUTLET_NAME_AUDIT_SQL = "WITH a AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS tabel, kota, count(*) AS baris FROM {t} GROUP BY kota" for t in NAMED_TABLES) + r""")
SELECT tabel, kota, baris, (SELECT min(l.kota) FROM lokasi l
                            WHERE lower(trim(l.kota, E' \t\r\n')) = lower(trim(a.kota, E' \t\r\n'))) AS saran
FROM a WHERE NOT EXISTS (SELECT 1 FROM lokasi l WHERE l.kota = a.kota)
"""

DAILY_WEATHER_GAP_FILL_SQL = f"""
WITH w AS ({DAILY_WEATHER_SQL_BODY}),
u AS (SELECT * FROM w WHERE avg_suhu IS NOT NULL AND total_hujan IS NOT NULL),
l AS (SELECT kota, arg_min(latitude, site_id) AS lat, arg_min(longitude, site_id) AS lon FROM lokasi
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY kota),
s AS (SELECT u.*, lat, lon FROM u JOIN l USING (kota)),
m AS (SELECT l.kota, d.tanggal, l.lat, l.lon FROM l, (SELECT DISTINCT tanggal FROM s) d
      WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.kota = l.kota AND u.tanggal = d.tanggal)),
p AS (SELECT m.kota, s.tanggal, s.avg_suhu, s.avg_suhu_terasa, s.avg_kelembapan, s.avg_angin, s.total_hujan, s.avg_cloudiness,
             s.kondisi_dominan, s.deskripsi_dominan, s.kota AS kota_sumber,
             2 * 6371 * asin(sqrt(least(1, sin(radians(s.lat - m.lat) / 2) ** 2
               + cos(radians(m.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - m.lon) / 2) ** 2))) AS jarak_km
      FROM m JOIN s USING (tanggal)
      QUALIFY row_number() OVER (PARTITION BY m.kota, s.tanggal ORDER BY jarak_km, s.kota) = 1)
SELECT *, kota AS kota_sumber, 0::double AS jarak_km FROM u UNION ALL SELECT * FROM p
"""

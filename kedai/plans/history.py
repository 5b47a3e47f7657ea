"""What the load history of hourly weather tells: versions of each hour, and how to correct forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators.dedup import latest_per_key
from kedai.operators.versions import version_history
from kedai.plans.forecast import FORECAST_ROWS_SQL, latest_payloads, payload_rows
from kedai.schemas import HOURLY_COLUMNS
from kedai.sources.tables import read_table

VALUES = tuple(c for c in HOURLY_COLUMNS if c not in ("waktu", "kota"))


def weather_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values held for each outlet-hour, and from when until when, by load time."""
    loads = read_table(spark, data_dir, "riwayat_muat_cuaca").where(F.col("waktu").isNotNull())
    return version_history(loads, ["kota", "waktu"], VALUES, "dimuat_pada", "muat_id").select(
        *HOURLY_COLUMNS, "berlaku_dari", "berlaku_sampai")


def corrected_forecast(payloads: DataFrame, history: DataFrame) -> DataFrame:
    """Each outlet's newest temperature forecast, less the mean error of its forecasts at that hour of the day.

    Errors are forecast minus measured temperatures of all the outlet's forecasts, refetched ones each counted. Measured
    values are those loaded after their hour and by the time of the newest forecast, so later loads change nothing.
    """
    ahead = payload_rows(payloads).where(F.col("waktu") > F.col("diambil_pada")).select(
        "payload_id", "kota", "waktu", "diambil_pada", "suhu")
    newest = latest_payloads(payloads).select("payload_id", "kota", F.col("diambil_pada").cast("timestamp_ntz").alias("_now"))
    known = history.join(newest.select("kota", "_now"), "kota").where(
        (F.col("dimuat_pada") > F.col("waktu")) & (F.col("dimuat_pada") <= F.col("_now")))
    measured = latest_per_key(known.select("kota", "waktu", "suhu", "dimuat_pada", "muat_id"), ["kota", "waktu"],
                              ["dimuat_pada", "muat_id"]).select("kota", "waktu", F.col("suhu").alias("_measured"))
    error = F.nanvl(F.col("suhu") - F.col("_measured"), F.lit(None).cast("double"))
    bias = ahead.join(measured, ["kota", "waktu"]).groupBy("kota", F.hour("waktu").alias("_hour")).agg(
        F.count(error).alias("n_galat"), F.avg(error).alias("_bias"))
    current = ahead.join(newest.select("payload_id"), "payload_id", "left_semi").withColumn("_hour", F.hour("waktu"))
    return current.join(bias, ["kota", "_hour"], "left").select(
        "kota", "waktu", "diambil_pada", "suhu", F.coalesce("n_galat", F.lit(0)).cast("bigint").alias("n_galat"),
        (F.col("suhu") - F.coalesce("_bias", F.lit(0.0))).alias("suhu_terkoreksi"))


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest temperature forecasts, corrected by the error that forecasts have shown so far."""
    return corrected_forecast(read_table(spark, data_dir, "prakiraan_cuaca"), read_table(spark, data_dir, "riwayat_muat_cuaca"))


# -- reference SQL (DuckDB) for tests ------------------------------------------------

WEATHER_VERSION_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM riwayat_muat_cuaca WHERE waktu IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY kota, waktu, dimuat_pada ORDER BY muat_id DESC) = 1),
c AS (SELECT *, ROW({', '.join(VALUES)}) AS v FROM t),
d AS (SELECT *, row_number() OVER w AS i, lag(v) OVER w AS b FROM c WINDOW w AS (PARTITION BY kota, waktu ORDER BY dimuat_pada))
SELECT {', '.join(HOURLY_COLUMNS)}, dimuat_pada AS berlaku_dari,
       lead(dimuat_pada) OVER (PARTITION BY kota, waktu ORDER BY dimuat_pada) AS berlaku_sampai
FROM d WHERE i = 1 OR v IS DISTINCT FROM b
"""

FORECAST_BIAS_CORRECTION_SQL = "WITH " + FORECAST_ROWS_SQL + """,
nw AS (SELECT kota, max((diambil_pada, payload_id)) AS t FROM vp GROUP BY kota),
ah AS (SELECT * FROM fx WHERE waktu > diambil_pada),
ms AS (SELECT h.kota, h.waktu, arg_max_null(h.suhu, (h.dimuat_pada, h.muat_id)) AS ukur
       FROM riwayat_muat_cuaca h JOIN nw USING (kota) WHERE h.dimuat_pada > h.waktu AND h.dimuat_pada <= nw.t[1] GROUP BY ALL),
er AS (SELECT ah.kota, hour(ah.waktu) AS jam, ah.suhu - ms.ukur AS e FROM ah JOIN ms USING (kota, waktu)
       WHERE NOT coalesce(isnan(ah.suhu - ms.ukur), true)),
bs AS (SELECT kota, jam, count(*) AS n, avg(e) AS b FROM er GROUP BY ALL)
SELECT ah.kota, ah.waktu, ah.diambil_pada, ah.suhu, coalesce(bs.n, 0) AS n_galat, ah.suhu - coalesce(bs.b, 0) AS suhu_terkoreksi
FROM ah JOIN nw ON ah.payload_id = nw.t[2] AND ah.kota = nw.kota LEFT JOIN bs ON bs.kota = ah.kota AND bs.jam = hour(ah.waktu)
"""

"""The daily entry point: three independent loads, then the flagship report over their tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.operators.weather import daily_weather, hourly_columns
from kedai.plans import calendar as cal
from kedai.plans import forecast, revenue
from kedai.plans.reports import revenue_report
from kedai.plans.sales import SalesModel
from kedai.plans.weather import with_month
from kedai.session import scratch_dir
from kedai.sources.store import TableStore
from kedai.sources.tables import read_table

log = logging.getLogger(__name__)

REQUIRED = ("prakiraan_cuaca", "cuaca_historis", "rincian_penjualan", "ekspor_penjualan", "pendapatan_harian",
            "daftar_libur", "hari_libur")


def daily_refresh(spark: SparkSession, data_dir: str, store: TableStore, start: str = "2026-01-01",
                  end: str = "2026-12-31") -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Run the weather, revenue and calendar loads into ``store``, then build the report.

    Every input is opened first, so a missing one fails the run before any write. Each
    load validates before it writes and publishes through the store, so a failing load
    leaves its own table as it was and a rerun after a stop gives the same tables.
    """
    inputs = {name: read_table(spark, data_dir, name) for name in REQUIRED}
    store.seed("cuaca_historis", with_month(hourly_columns(inputs["cuaca_historis"])), partition_by=["bulan"])
    store.seed(revenue.TABLE, revenue.with_month(inputs["pendapatan_harian"].select(*revenue.COLUMNS)),
               partition_by=["bulan"])
    store.seed("hari_libur", inputs["hari_libur"].select(*cal.CALENDAR_TABLE.fieldNames()))

    counts = {"cuaca_historis": forecast.ingest_into_store(store, inputs["prakiraan_cuaca"])}
    new_daily = SalesModel(inputs["rincian_penjualan"], inputs["ekspor_penjualan"]).current_daily()
    counts[revenue.TABLE] = revenue.reload_months(store, new_daily.select(*revenue.COLUMNS))
    staged = f"{store.root}/_incoming/hari_libur_{start}_{end}.csv"
    cal.calendar_build(spark, data_dir, start, end, stage_path=staged)
    counts["hari_libur"] = cal.load_calendar(store, staged)
    log.info("daily refresh loads: %s", counts)

    weather = daily_weather(store.read("cuaca_historis"))
    report = revenue_report(store.read(revenue.TABLE).select(*revenue.COLUMNS), weather, store.read("hari_libur"))
    return report, counts


def daily_refresh_all(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Daily entry point: ingest forecasts, reload revenue, load the calendar, produce the report."""
    store = TableStore(spark, store_root or scratch_dir(spark, "store"))
    report, _ = daily_refresh(spark, data_dir, store)
    return report.select(*[F.col(c) for c in report.columns])


# -- reference SQL (DuckDB) for tests ------------------------------------------------

def _refresh_sql() -> str:
    from kedai.plans.calendar import CALENDAR_LOAD_SQL
    from kedai.plans.forecast import WEATHER_FORECAST_INGEST_SQL
    from kedai.plans.reports import REPORT_SQL_BODY
    from kedai.plans.revenue import REVENUE_MONTH_RELOAD_SQL

    body = (REPORT_SQL_BODY.strip()[len("WITH "):]
            .replace("FROM cuaca_historis", "FROM ch")
            .replace("FROM pendapatan_harian p", "FROM ph p")
            .replace("LEFT JOIN hari_libur h", "LEFT JOIN hl h"))
    return (f"WITH ch AS ({WEATHER_FORECAST_INGEST_SQL}),\nph AS ({REVENUE_MONTH_RELOAD_SQL}),\n"
            f"hl AS ({CALENDAR_LOAD_SQL}),\n{body}\nSELECT * FROM r")


DAILY_REFRESH_ALL_SQL = _refresh_sql()

"""kedai: coffee-shop revenue, weather and holiday-calendar analytics on Apache Spark.

The library turns raw point-of-sale exports into daily revenue, flattens and labels
hourly weather forecasts, generates a calendar with weekend and holiday flags, keeps
those tables current with repeatable incremental loads, and joins them into a daily
report with day-type, rainfall and temperature categories, for any number of outlets.

Layout:

* ``kedai.functions``  column expressions (parsing, labels, buckets, rounding)
* ``kedai.operators``  DataFrame -> DataFrame building blocks (dedup, loads, aggregates)
* ``kedai.sources``    table readers, CSV staging and the partitioned table store
* ``kedai.plans``      the jobs and reports, each a function of (spark, data_dir)
* ``kedai.streaming``  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"

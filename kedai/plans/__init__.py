"""The jobs and reports. Each public job is a function of ``(spark, data_dir)`` that reads the
tables of ``data_dir`` and returns a DataFrame; pure DataFrame functions sit beside them."""

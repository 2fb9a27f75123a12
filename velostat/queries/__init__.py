"""Named queries. Each takes ``(spark, data_dir)``, reads the tables in
``data_dir`` (``movements.parquet``, ``movement_lines.parquet``,
``stations.parquet``, ``report_lines.parquet``) and returns a DataFrame.

Trip studies run over the monthly files of years 2017 and 2018, all twelve
months (n_weeks = 96, n_years = 2), unless a query says otherwise.
"""

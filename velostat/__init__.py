"""velostat: bike-share trip analytics on Spark.

The package turns operator trip logs (typed records or raw monthly JSON
Lines files) into a canonical trip table and computes station, rider and
duration studies from it with Spark's DataFrame API.

Layout:
    functions/  column expressions (departure-time parsing, JSON decoding,
                report-line formatting and tokenizing)
    sources/    readers: typed movements, raw monthly lines, station catalog,
                published reports
    operators/  reusable DataFrame building blocks (keyed counts, ranking,
                nesting, size-checked joins, exact-size stratified sampling)
    plans/      the studies and analyses, each a DataFrame -> DataFrame function
    sinks/      report and table writers
    streaming/  Structured Streaming versions of ingestion and running counts
    queries/    named entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"

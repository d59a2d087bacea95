"""seriescast: daily case-count forecasting as composable Spark DataFrame jobs.

The package turns landed per-unit daily report lines into clean daily series,
splits them by time, builds calendar / difference / rolling-mean features,
fits regression forests to the next day's change, scores them against a
"same as yesterday" baseline, searches feature subsets, and publishes
multi-day forecasts.  Log events of the job are shaped and filed by day with a
Structured Streaming job.

Layout:
  functions/  column expressions (dates, cleaning, error metrics)
  sources/    table readers, report versioning, landing, data-lake sinks
  operators/  DataFrame -> DataFrame building blocks (series, features,
              forests, search, forecast, reports, logs, history)
  plans/      the named jobs, each a function of (spark, tables_dir)
  streaming/  Structured Streaming jobs (log index, report merge)
"""

__version__ = "0.1.0"

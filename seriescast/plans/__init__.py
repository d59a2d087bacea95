"""Named jobs.  Each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` holds the landed tables as ``<name>.parquet``.  Parameters
(run date, training start, holdout, window, horizon, trees, seed) default to
the values in ``params`` and can be passed as keyword arguments.
"""

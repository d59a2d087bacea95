"""DataFrame-to-DataFrame building blocks of the forecasting job.

Every operator takes ``keys``: the columns that identify one series.  An
empty list means one total series.
"""

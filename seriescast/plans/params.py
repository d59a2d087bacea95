"""Default parameters of the named jobs."""

import datetime as dt

# The run day; validation ends the day before it.
AS_OF = dt.date(2021, 7, 1)
# Training starts after this day.
START = dt.date(2021, 4, 9)
# Days before the run day used for validation.
HOLDOUT_DAYS = 22
# Rows in the rolling mean.
WINDOW = 5
# Forecast horizon in days.
DAYS = 10
# Trees per forest and the random seed.
NUM_TREES = 100
SEED = 0
# Trees of the what-if model.
WHAT_IF_TREES = 500
# Explicit split bounds of the fixed split.
FIXED_START = dt.date(2021, 3, 31)
FIXED_CUT = dt.date(2021, 6, 1)
FIXED_END = dt.date(2021, 6, 23)
# Run dates covered by the vintage series.
VINTAGE_FIRST = dt.date(2021, 5, 1)
VINTAGE_LAST = dt.date(2021, 7, 1)
# Zone of log time text.
LOG_ZONE = "America/Sao_Paulo"
# Run whose saved feature selection is looked up.
SELECTION_RUN = 62
# Rows in the series preview and entries in the search leaderboard.
PREVIEW_ROWS = 10
LEADERBOARD_SIZE = 5
# Last run date of the forecast backtest, and the days of history each of its runs uses.
BACKTEST_LAST = dt.date(2021, 6, 21)
BACKTEST_DAYS = 83

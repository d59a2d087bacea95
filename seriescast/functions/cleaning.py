"""Cell-level cleaning expressions for raw report columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into NULL so comparisons and sums treat it as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def mask_non_digits(c: Column) -> Column:
    """Replace each character that is not an ASCII digit with '0'.

    NULL is taken as '0'.  Length in code points is kept: 'ab 12' -> '00012'.
    """
    return F.regexp_replace(F.coalesce(c, F.lit("0")), "[^0-9]", "0")


def zero_non_digit_cells(c: Column) -> Column:
    """Replace a whole cell by '0' when it is NULL or holds any non-digit."""
    return F.when(c.isNull() | c.rlike("[^0-9]"), F.lit("0")).otherwise(c)


def truncate_count(c: Column) -> Column:
    """NULL or NaN -> 0, then truncate toward zero into BIGINT (10.9 -> 10, -9.7 -> -9)."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(c.cast("long")).cast("long")


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace missing values in every column with zero of the column's type.

    Numeric NULL and NaN become 0; string NULL becomes the text '0'.  Other
    types are left alone.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    out = df
    if numeric:
        out = out.na.fill(0, subset=numeric)
    if strings:
        out = out.na.fill("0", subset=strings)
    return out

"""Number the rows of a table of any size in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spark's ids of ordered rows: the partition in the high bits, the row in it in the low ones.
ROW_BITS = 33


def number_rows(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``position``, from 0 in ascending order of the columns ``order``.

    Many tasks sort a range of rows each; a running total of the ranges' sizes,
    a row per range, gives the position at which each begins.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Cut here, as another run could draw the ranges elsewhere.
    ranges = ranges.withColumn("position", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("position", ROW_BITS).alias("part")
    sizes = ranges.groupBy(part).agg(F.count("*").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    rows = ranges.withColumns({"part": part, "row": F.col("position").bitwiseAND((1 << ROW_BITS) - 1)})
    return rows.join(F.broadcast(starts), "part").select(*df.columns, (F.col("start") + F.col("row")).alias("position"))

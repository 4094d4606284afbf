"""Rows that a table lacks, counted with multiplicity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_rows(whole: DataFrame, stored: DataFrame) -> DataFrame:
    """What must be added to ``stored`` so that it equals ``whole`` as a multiset.

    A row that ``whole`` has ``n`` times and ``stored`` ``m`` times comes out ``n - m``
    times; NULLs equal each other.  Rows that only ``stored`` has change nothing.  Both
    sides are counted before they are shuffled, so a row repeated very often moves as
    one row for each task.
    """
    columns = whole.columns
    counts = [
        side.groupBy(*columns).agg((F.count(F.lit(1)) * F.lit(sign)).alias("copies"))
        for side, sign in ((whole, 1), (stored.select(*columns), -1))
    ]
    lacking = counts[0].unionByName(counts[1]).groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return lacking.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select(*columns)

"""The first rows of each group by some order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is ranked in before its best rows meet.
PARTS = 64


def first_of_each(df: DataFrame, groups: list[str], order: list, first: int) -> DataFrame:
    """The ``first`` rows of each group, with their ``rank`` from 1.

    A group is ranked in parts, and at most ``first`` rows of each part are ranked again,
    so a group with most of all rows doesn't land in one task.
    """
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(PARTS))
    within = Window.partitionBy(*groups, "_part").orderBy(*order)
    best = df.withColumn("_part", part).withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= first).drop("_part", "rank")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= first)

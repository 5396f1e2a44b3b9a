"""Database tables through Spark's JDBC source.

A table is read in parallel by splitting a numeric column into ranges, one
query per partition, so no single connection streams the whole table. The
range bounds come from one ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Every row and column of ``table``; split over ``partitions`` queries on ``partition_column`` when given."""
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **properties}
    if partition_column is None:
        return spark.read.format("jdbc").options(**options).load()
    bounds = (
        spark.read.format("jdbc")
        .options(**{**options, "dbtable": f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"})
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.format("jdbc").options(**options).load()
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(partitions))
        .load()
    )


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], replace: bool = True, batch_size: int = 10_000) -> None:
    """Writes ``df`` to ``table``: replaces it, columns included, or appends to it. A missing table is created."""
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), **properties)
        .mode("overwrite" if replace else "append")
        .save()
    )

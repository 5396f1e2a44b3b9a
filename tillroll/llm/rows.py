"""Numbers for the rows of a table whose ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(docs: DataFrame, name: str = "row") -> tuple[DataFrame, str]:
    """``docs`` with a column that numbers its rows, and the name of that column, which no other column has.

    Rows are numbered as they are read, and nothing is copied. So ``docs`` must come
    from files, as they are or filtered: these are cut into parts the same way each time they are read.
    By default Spark cuts them by the cores it has at that moment, and a lost executor
    would change the numbers; so the number of parts is fixed for the session first.
    """
    spark = docs.sparkSession
    if not spark.conf.get("spark.sql.files.minPartitionNum", None):
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name

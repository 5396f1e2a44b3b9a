"""Tables extracted from a folder of paged documents, as a Spark job.

Documents are read whole with the ``binaryFile`` source (a document cannot
be split, so the job scales with the number of documents) and each one is
handed to an extractor on the executors through ``mapInPandas``. The
extractor turns a document's bytes into (page, row) pairs; the library stacks
every table of every page into one table with an explicit schema.

``paged_csv_tables`` is the extractor for the paged text layout used here:
pages separated by form feeds, each page one table whose first line is its
header. Layout-aware extraction from other formats plugs in the same way.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillroll.session import ship_by_value

# Extractor: document bytes -> (page number within the document, {column: text}) per table row.
Extractor = Callable[[bytes], Iterable[tuple[int, dict[str, str | None]]]]

# Cell text that stands for a missing value in the paged text layout.
NULL_TOKEN = "\\N"


class PagedCsvTables:
    """Extractor for paged text: form-feed separated pages, each a CSV table with a header line."""

    def __init__(self, null_token: str = NULL_TOKEN, encoding: str = "utf-8"):
        self.null_token = null_token
        self.encoding = encoding

    def __call__(self, content: bytes) -> Iterator[tuple[int, dict[str, str | None]]]:
        text = content.decode(self.encoding)
        for number, page in enumerate(text.split("\f"), start=1):
            lines = list(csv.reader(io.StringIO(page.strip("\n"))))
            if not lines:
                continue
            header, rows = lines[0], lines[1:]
            for row in rows:
                if not row:
                    continue
                yield number, {h: (None if v == self.null_token else v) for h, v in zip(header, row)}


paged_csv_tables = PagedCsvTables()


def read_documents(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Every document file under ``folder`` (recursively) as (path, content[, partition columns])."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def extract_tables(documents: DataFrame, schema: StructType, extractor: Extractor = paged_csv_tables) -> DataFrame:
    """Stacks every table row of every page of every document into one table typed by ``schema``.

    ``page`` is the page number within the document, shifted by the
    document's ``first_page`` column when it has one (parts of a longer
    document). Columns a page lacks are null; extra ones are ignored.
    """
    ship_by_value(extractor)
    names = [f.name for f in schema.fields if f.name != "page"]
    has_first = "first_page" in documents.columns
    source = documents.select("content", (F.col("first_page") if has_first else F.lit(1)).cast("int").alias("first_page"))
    out_schema = StructType([StructField(n, StringType(), True) for n in names] + [StructField("page", IntegerType(), True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content, first in zip(batch["content"], batch["first_page"]):
                for number, record in extractor(bytes(content)):
                    rows.append([record.get(n) for n in names] + [int(first) + number - 1])
            yield pd.DataFrame(rows, columns=names + ["page"])

    stacked = source.mapInPandas(run, out_schema)
    return stacked.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

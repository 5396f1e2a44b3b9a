"""File sources: Parquet tables, CSV, JSON records and column-layout JSON.

All readers take an explicit schema. Known columns get their declared type;
columns a file carries beyond the schema pass through unchanged, so an
upstream addition never breaks a load.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tillroll.functions.text import MISSING_TOKENS
from tillroll.session import stored
from tillroll.sources.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType, keep_extra: bool = True) -> DataFrame:
    """Reads Parquet with ``schema`` for the declared columns.

    With ``keep_extra`` any columns the files carry beyond ``schema`` are
    appended with their stored types.
    """
    full = schema
    if keep_extra:
        known = {f.name for f in schema.fields}
        extra = [f for f in spark.read.parquet(path).schema.fields if f.name not in known]
        if extra:
            full = StructType(list(schema.fields) + extra)
    return spark.read.schema(full).parquet(path)


def read_source(spark: SparkSession, source_dir: str, name: str, keep_extra: bool = True) -> DataFrame:
    """Reads one of the six raw retail sources from a folder of Parquet tables."""
    return read_parquet(spark, table_path(source_dir, name), RAW_SCHEMAS[name], keep_extra)


def _tokens_to_null(df: DataFrame, schema: StructType) -> DataFrame:
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(~c.isin(MISSING_TOKENS), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    multi_line: bool = False,
    missing_tokens_to_null: bool = True,
) -> DataFrame:
    """CSV with a header line: columns are found by name, in any order.

    Declared columns are typed by ``schema``, null where a cell doesn't fit or
    the file lacks the column; columns beyond it follow as text.

    Cells holding a missing-value token (``NA``, ``N/A``, ``NULL``, ``NaN`` ...)
    become null, as a pandas-style reader would treat them. ``multi_line`` allows
    quoted newlines, at the price of one task per file.
    """
    text = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line).csv(path)
    extra = [c for c in text.columns if c not in schema.names]
    typed = [(F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    df = text.select(*typed, *[F.col(f"`{c}`") for c in extra])
    return _tokens_to_null(df, schema) if missing_tokens_to_null else df


#: One name of a header line, quoted or not.
_HEADER_NAME = r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'


def read_csv_files(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False, files: str = "*") -> DataFrame:
    """A folder of CSV files, each with a header line and a column order of its own.

    Cells find their columns by a table of header lines, joined to them by file, so
    there is one plan for any number of files and headers. Columns are typed as in
    ``read_csv``. ``files`` is a pattern that file names must match.
    """
    file = F.col("_metadata.file_path").alias("_file")
    lines = spark.read.option("pathGlobFilter", files).text(path).where("_metadata.file_block_start = 0")
    first = lines.select(file, "value", F.monotonically_increasing_id().alias("line")).groupBy("_file").agg(F.min_by("value", "line").alias("header"))
    names = F.transform(F.regexp_extract_all("header", F.lit(_HEADER_NAME), 1), lambda n: F.replace(F.regexp_replace(n, '^"|"$', ""), F.lit('""'), F.lit('"')))
    headers = stored(first.select("_file", names.alias("_names")), "csv-headers")
    # Column names are few, however many files there are.
    known = headers.select(F.explode("_names").alias("name"), F.size("_names").alias("n")).groupBy("name").agg(F.max("n").alias("n")).collect()
    extra = sorted({r["name"] for r in known} - {"", *schema.names})

    cells = StructType([StructField(f"_c{i}", StringType()) for i in range(max((r["n"] for r in known), default=1))])
    rows = spark.read.schema(cells).options(header=True, escape='"', multiLine=multi_line, pathGlobFilter=files).csv(path)
    rows = rows.select(file, F.array(*cells.names).alias("_cells")).join(headers, "_file")
    # The place of a name that the header lacks is 0, so its cell is null.
    cell = lambda name: F.get("_cells", F.array_position("_names", F.lit(name)).cast("int") - 1)
    typed = [cell(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return _tokens_to_null(rows.select(*typed, *[cell(name).alias(name) for name in extra]), schema)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON documents holding an array of records (or one record per line)."""
    return spark.read.option("multiLine", True).schema(schema).json(path)


def read_json_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON documents laid out as ``{column: {row: value}}``.

    Each document is read whole, parsed into a map of maps, exploded to
    (document, row, column, value) cells and pivoted back to rows. The pivot
    columns are fixed by ``schema`` so no extra pass is needed to find them.
    Values keep their JSON text and are then cast to the declared types.
    """
    return _rows_of_columns(_documents(spark, path), schema)


def read_json_files(spark: SparkSession, path: str, schema: StructType, files: str = "*") -> DataFrame:
    """A folder of JSON documents in either layout: arrays of records, or ``{column: {row: value}}``."""
    docs = _documents(spark, path, files)
    is_array = F.col("value").rlike(r"\A\s*\[")
    records = docs.filter(is_array).select(F.inline(F.from_json("value", ArrayType(schema))))
    return records.unionByName(_rows_of_columns(docs.filter(~is_array), schema))


def _documents(spark: SparkSession, path: str, files: str = "*") -> DataFrame:
    return spark.read.option("pathGlobFilter", files).text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("_doc"))


def _rows_of_columns(docs: DataFrame, schema: StructType) -> DataFrame:
    cells = (
        docs.select(
            "_doc",
            F.from_json("value", MapType(StringType(), MapType(StringType(), StringType()))).alias("m"),
        )
        .select("_doc", F.explode("m").alias("_column", "rows"))
        .select("_doc", "_column", F.explode("rows").alias("_row", "_value"))
    )
    names = [f.name for f in schema.fields]
    wide = cells.groupBy("_doc", "_row").pivot("_column", names).agg(F.first("_value"))
    return wide.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_json(spark: SparkSession, path: str, schema: StructType, layout: str = "records") -> DataFrame:
    """JSON in either layout: ``records`` or ``columns``."""
    if layout == "records":
        return read_json_records(spark, path, schema)
    if layout == "columns":
        return read_json_columns(spark, path, schema)
    raise ValueError(f"unknown JSON layout {layout!r}")


# File extensions the object-store reader accepts, and the reader for each.
OBJECT_READERS = {".csv": "csv", ".json": "json"}


def object_store_path(address: str) -> str:
    """Turns ``s3://bucket/key`` or an HTTPS bucket URL into a Hadoop ``s3a://`` path.

    Local paths and other Hadoop schemes pass through unchanged. Bucket names
    keep their dots.
    """
    parsed = urlparse(address)
    if parsed.scheme in ("s3", "s3a", "s3n"):
        return f"s3a://{parsed.netloc}{parsed.path}"
    if parsed.scheme in ("http", "https") and ".s3." in parsed.netloc:
        bucket = parsed.netloc.split(".s3.")[0]
        return f"s3a://{bucket}{parsed.path}"
    return address


def read_object(
    spark: SparkSession, address: str, schema: StructType, json_layout: str = "records"
) -> DataFrame:
    """Reads a CSV or JSON object, choosing the reader by extension; others are refused."""
    path = object_store_path(address)
    ext = os.path.splitext(urlparse(path).path or path)[1].lower()
    kind = OBJECT_READERS.get(ext)
    if kind is None:
        raise ValueError(f"unsupported object type {ext!r} for {address}")
    if kind == "csv":
        return read_csv(spark, path, schema)
    return read_json(spark, path, schema, json_layout)


def read_object_folder(spark: SparkSession, address: str, schema: StructType) -> DataFrame:
    """All CSV and JSON files of one folder as one table; a file with another ending is refused.

    The ending decides the format, exactly as it is written. Names that start with
    ``_`` or ``.`` belong to no table and are passed over.
    """
    path = object_store_path(address)
    # Only the names are read here.
    names = spark.read.format("binaryFile").load(path).select("path")
    other = names.where(~(F.col("path").endswith(".csv") | F.col("path").endswith(".json"))).orderBy("path").first()
    if other:
        raise ValueError(f"neither CSV nor JSON: {other['path']}")
    text = read_csv_files(spark, path, schema, multi_line=True, files="*.csv")
    return text.unionByName(read_json_files(spark, path, schema, files="*.json"), allowMissingColumns=True)

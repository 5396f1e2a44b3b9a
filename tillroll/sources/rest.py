"""Keyed fetches from a web service, run as a Spark job over a table of ids.

Ids are spread over partitions and each task fetches its ids with a small
thread pool, so the number of requests in flight is bounded by partitions
times threads. Every id yields one row: its HTTP status and the response
body. Failed ids stay in the result with their status (0 when no response
came back at all) instead of vanishing, and the records of successful ids
are parsed with an explicit schema.

A service that is busy or briefly gone answers later: ids that failed so are
asked for again in further rounds, with longer waits, while all answers so far
stay stored.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillroll.session import ship_by_value, stored

FETCH_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("status", IntegerType(), False),
        StructField("body", StringType(), True),
    ]
)

Fetch = Callable[[int], tuple[int, str | None]]


class HttpFetcher:
    """GETs ``url_template.format(id=...)`` with fixed headers; returns (status, body).

    A picklable object, so Spark can ship it to executors. ``file:`` URLs are
    read the same way, which serves tests and local mirrors.
    """

    def __init__(self, url_template: str, headers: dict[str, str] | None = None, timeout: float = 10.0):
        self.url_template = url_template
        self.headers = dict(headers or {})
        self.timeout = timeout

    def __call__(self, record_id: int) -> tuple[int, str | None]:
        request = urllib.request.Request(self.url_template.format(id=record_id), headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                status = getattr(response, "status", None) or 200
                return int(status), response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return int(err.code), None
        except (urllib.error.URLError, OSError, ValueError):
            return 0, None


def fetch_all(ids: DataFrame, fetch: Fetch, id_column: str = "id", partitions: int | None = None, threads: int = 8) -> DataFrame:
    """One row per id of ``ids``: (id, status, body), fetched in parallel on the executors."""
    ship_by_value(fetch)
    source = ids.select(F.col(id_column).cast("long").alias("id"))
    if partitions:
        source = source.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                record_ids = [int(i) for i in batch["id"]]
                results = list(pool.map(fetch, record_ids))
                yield pd.DataFrame(
                    {
                        "id": record_ids,
                        "status": [int(s) for s, _ in results],
                        "body": [b for _, b in results],
                    }
                )

    return source.mapInPandas(run, FETCH_SCHEMA)


def may_answer_later(status: Column) -> Column:
    """Whether a failure may pass: no response, a timeout, too many requests or a fault of the server."""
    return status.isin(0, 408, 425, 429) | status.between(500, 599)


def fetch_in_rounds(
    ids: DataFrame,
    fetch: Fetch,
    id_column: str = "id",
    partitions: int | None = None,
    threads: int = 8,
    rounds: int = 3,
    wait: float = 1.0,
) -> DataFrame:
    """Like ``fetch_all``, but asks again for ids whose failure may pass, up to ``rounds`` times in all.

    The second round starts after ``wait`` seconds, and each later one waits twice as long. Every round's
    answers are stored, so neither a later round nor a lost executor fetches a finished id again.
    The result has the last answer for each id.
    """
    asked = ids.select(F.col(id_column).cast("long").alias("id"))
    answers = None
    for number in range(1, rounds + 1):
        fetched = stored(fetch_all(asked, fetch, partitions=partitions, threads=threads), "fetched-records")
        failed = fetched.where(may_answer_later(F.col("status")))
        last = number == rounds or failed.isEmpty()
        final = fetched if last else fetched.where(~may_answer_later(F.col("status")))
        answers = final if answers is None else answers.unionByName(final)
        if last:
            break
        time.sleep(wait * 2 ** (number - 1))
        asked = failed.select("id")
    return answers


def parse_records(fetched: DataFrame, schema: StructType, ok_status: int = 200) -> DataFrame:
    """Fetched rows with the JSON body of successful ids parsed into ``schema``'s columns.

    Non-string JSON values keep their JSON text in string columns. Failed ids
    keep their status and have null record columns.
    """
    parsed = fetched.withColumn(
        "_r", F.when(F.col("status") == ok_status, F.from_json("body", schema, {"mode": "PERMISSIVE"}))
    )
    return parsed.select("id", "status", *[F.col("_r").getField(f.name).alias(f.name) for f in schema.fields])


def fetch_records(
    spark: SparkSession, fetch: Fetch, count: int, schema: StructType, partitions: int | None = None, rounds: int = 3, wait: float = 1.0
) -> DataFrame:
    """Fetches records ``0 .. count-1`` in up to ``rounds`` rounds and parses them with ``schema``; failed ids keep their status."""
    return parse_records(fetch_in_rounds(spark.range(count), fetch, partitions=partitions, rounds=rounds, wait=wait), schema)

"""Whole groups of rows for Arrow functions, many small groups at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_whole_groups(df: DataFrame, key: str, function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Calls ``function`` on tables that hold complete groups of the integer ``key``, each group's rows together.

    Cheaper than a call for each group where groups are small and many. A
    group must fit a task; callers bound their size.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, key):
            yield function(table)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        # The last group may go on in the next batch.
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[0].as_py() != keys[0]):
            done = held + ([batch.slice(0, last)] if last else [])
            yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end of the last."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

"""Session settings and the shared folder for intermediate tables.

Jobs that must cut lineage or stage tables write under the folder the
cluster names in ``spark.checkpoint.dir``. Only when no such folder is set
(a laptop or a test run) is a fresh local folder chosen and registered.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; applied by ``build_session`` and checked by jobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None, app: str = "tillroll") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    ``master=None`` leaves the master to the launcher (``spark-submit`` or the
    cluster's defaults).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session for checkpoints and staged tables.

    Taken from the context's checkpoint folder or ``spark.checkpoint.dir``. Only
    a local-mode session with neither set (a laptop run) gets a fresh folder of
    its own; on a cluster the setting is required, since a folder on one machine
    is invisible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder; the result reads it back.

    For an expensive intermediate that a plan uses more than once in forms the
    optimizer cannot share. A reliable checkpoint survives the loss of the
    executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


#: Folders that this process wrote and may therefore delete, in the order of writing.
_written: dict[str, None] = {}


def note_written(path: str) -> str:
    """Remembers that this process is about to write the new folder ``path``."""
    _written[path] = None
    return path


def written_here(path: str) -> bool:
    """Whether this process wrote ``path`` and hasn't deleted it since."""
    return path in _written


def delete_written(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this process wrote; any other path is refused."""
    if path not in _written:
        raise ValueError(f"{path} was not written by this process")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    del _written[path]


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes what ``stored`` writes inside the block when it ends; results must not read it any more."""
    before = len(_stored)
    try:
        yield
    finally:
        while len(_stored) > before:
            delete_written(spark, _stored.pop())


_stored: list[str] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root, and read back.

    Like ``cut_lineage``, for wide or large intermediates: the files are
    compressed, and later steps read only the columns they need.
    """
    path = note_written(scratch_dir(df.sparkSession, purpose))
    _stored.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that go to Python functions at once where they hold whole texts.
TEXT_BATCH_ROWS = 2000


def limit_text_batches(spark: SparkSession) -> None:
    """Lowers the session's rows a batch to ``TEXT_BATCH_ROWS``; a lower setting stays.

    Spark counts a batch in rows, and both the JVM and the Python worker hold all of it.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXT_BATCH_ROWS:
        spark.conf.set(setting, str(TEXT_BATCH_ROWS))


# Top-level packages the executors always have; objects from them travel by reference.
_INSTALLED_EVERYWHERE = {"builtins", "pyspark", "pandas", "numpy", "pyarrow", "urllib", "csv", "io", "json"}


def ship_by_value(*objects: object) -> None:
    """Lets executors unpickle functions and objects without importing the module that defines them.

    Code handed to ``mapInPandas`` may come from an application module that
    is on the driver's path only; registering that module with cloudpickle
    sends its definitions along with the task instead.
    """
    from pyspark import cloudpickle

    for obj in objects:
        name = getattr(obj, "__module__", None) or type(obj).__module__
        module = sys.modules.get(name or "")
        if module is None or name == "__main__" or name.split(".")[0] in _INSTALLED_EVERYWHERE:
            continue
        cloudpickle.register_pickle_by_value(module)

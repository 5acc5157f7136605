"""Session-level settings the jobs rely on: storage and checkpoint folders.

Both folders come from the session, so on a cluster they point at shared
storage the operator configured.  ``spark.ordermart.storage.root`` chooses where
marts, states and reports are written; without it the catalog warehouse is
used.  Iterative jobs cut lineage with ``DataFrame.checkpoint()`` in the
folder named by ``spark.checkpoint.dir``; a folder is chosen only when the
session has none (as in local tests).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORAGE_ROOT_CONF = "spark.ordermart.storage.root"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def storage_root(spark: SparkSession) -> str:
    """Folder holding the published tables, job states and report files."""
    root = spark.conf.get(STORAGE_ROOT_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "ordermart")
    return root


def storage_path(spark: SparkSession, *parts: str) -> str:
    return _join(storage_root(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """Sortable unique identifier of one job run."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def stored_once(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept as Parquet beside the checkpoints, where it takes the least room.

    For rows that are read many times and costly to compute.
    """
    spark = df.sparkSession
    path = _join(ensure_checkpoint_dir(spark), f"rows-{new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def open_files_at_once(spark: SparkSession, files: int) -> Iterator[None]:
    """Let a task of a partitioned write keep ``files`` files open, one per partition value.

    Without this, Spark sorts the rows of each task by partition value.  It also
    does so from the moment that the files reach its limit, so that is one more.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(files + 1))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)

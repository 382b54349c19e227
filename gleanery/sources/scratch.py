"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, and is removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.folders import OwnedFolder

_scratch_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory and return its path."""
    folder = OwnedFolder(
        spark, f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    if (scoped_dirs := _scratch_scope.get()) is not None:
        scoped_dirs.append(folder)
    return folder.path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning for
    each consumer and gives the planner accurate size statistics.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Needed by long-running streams."""
    scoped_dirs: list[OwnedFolder] = []
    token = _scratch_scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_dirs:
            folder.remove()

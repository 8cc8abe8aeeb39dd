"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmart.session import overriding
from tillmart.sources.files import Folder

# Codec for tables made up mostly of IDs. Snappy only compresses repeated sequences, so it barely shrinks them.
COMPRESSION = "zstd"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tillmart-")


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


def _get_app_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _app_folders:
        _app_folders[cache_key] = Folder(spark, root).add_temporary_folder("tillmart")
    return f"{root}/{_app_folders[cache_key]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's own subfolder of ``spark.checkpoint.dir``."""
    return f"{_scope_folder.get() or _get_app_folder(spark)}/{prefix}-{uuid4().hex}"


def make_app_scoped_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`make_scratch_path`, but the path lasts until the application ends, even inside a scratch scope."""
    return f"{_get_app_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit instead of when the application ends.

    Use this for a pipeline stage or micro-batch that writes all of its output to stored tables.
    """
    app_folder = _get_app_folder(spark)
    with Folder(spark, app_folder).passing_folder("scope") as name:
        token = _scope_folder.set(f"{app_folder}/{name}")
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, release_shuffles: bool = False, compression: str | None = None
) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage and reading it back.

    This truncates the lineage and freezes values that depend on partitioning. Unlike a checkpoint, Parquet also
    allows column pruning and gives the planner accurate size statistics. With ``release_shuffles``, Spark deletes
    this computation's shuffle files as soon as it finishes, instead of waiting for garbage collection.
    """
    path = make_scratch_path(df.sparkSession, "rows")
    with (
        overriding(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS)
        if release_shuffles
        else nullcontext()
    ):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

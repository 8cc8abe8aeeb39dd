"""Helpers for running NumPy code on the texts of a DataFrame in bounded-size slices."""

from __future__ import annotations

import io
import pickle
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, octet_length
from pyspark.sql.pandas.types import to_arrow_schema

from tillmart.llm.arrays import run_offsets
from tillmart.sources.files import Folder
from tillmart.sources.scratch import make_app_scoped_path

# Intermediate arrays are several times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 2**20

Model = TypeVar("Model")

_applications_with_library: set[str] = set()


class CorpusSize(NamedTuple):
    documents: int
    text_bytes: int


def measure_corpus_size(docs: DataFrame) -> CorpusSize:
    """Count documents and text bytes, so that block and shard counts come from the data rather than a setting."""
    num_docs, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return CorpusSize(num_docs, text_bytes or 0)


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all executors, including those added later. Returns its name for ``SparkFiles.get``."""
    folder, _, name = (make_app_scoped_path(spark, "file") + suffix).rpartition("/")
    Folder(spark, folder).add(name, content)
    register = (
        spark.sparkContext.addPyFile if suffix == ".zip" else spark.sparkContext.addFile
    )
    register(f"{folder}/{name}")
    return name


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable on executors. If already zipped, assume it was shipped with ``--py-files``."""
    package = Path(__file__).parents[1]
    if (
        spark.sparkContext.applicationId in _applications_with_library
        or not package.is_dir()
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    distribute_file(spark, buffer.getvalue(), ".zip")
    _applications_with_library.add(spark.sparkContext.applicationId)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused memory to the OS on exit. Spark keeps idle workers, which would otherwise stay at peak usage."""
    yield
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges whose sizes total about ``limit``. Rows are never split, and each adds a fixed overhead."""
    return pairwise(
        run_offsets(np.cumsum(sizes + 256, dtype=np.int64) // limit).tolist()
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a text or list column, each of about ``limit`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return (
        values[start:end]
        for start, end in slice_bounds(
            length_func(values).fill_null(0).to_numpy(), limit
        )
    )


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` as an Arrow UDF. Only its input column is serialized to Python, and nothing is shuffled."""
    distribute_library(spark)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        with returning_memory():
            return pa.concat_arrays(
                [func(chunk) for chunk in iter_slices(values, limit)]
            )

    return arrow_udf(apply_in_slices, return_type)


def summarize_partitions(
    docs: DataFrame,
    summarize: Callable[[Iterator[pa.Array]], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each partition's texts, passed as an iterator of slices, and return its output rows."""
    distribute_library(docs.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in summarize(
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            yield from table.to_batches()

    return docs.select("text").mapInArrow(process_partition, schema)


def fit_on_executor(df: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """Fit a small model to a bounded-size table on one executor. Losing that executor only causes a task retry."""
    distribute_library(df.sparkSession)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            with returning_memory():
                yield pa.record_batch(
                    {"model": [pickle.dumps(fit(pa.Table.from_batches(batches)))]}
                )

    model_rows = df.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit(to_arrow_schema(df.schema).empty_table())
    )


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch a stream sorted by integer keys into tables of complete groups, yielding each with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        key_arrays = [
            array.to_numpy()
            for key in keys
            for array in (table[key].is_null(), table[key].fill_null(0))
        ]
        offsets = run_offsets(*key_arrays)[:-1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
        pending = table[offsets[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))

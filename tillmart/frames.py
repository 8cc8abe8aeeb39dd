"""Mappings of table names to DataFrames, used to pass layers between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Builder = Callable[[str], DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """DataFrames keyed by table name. Each is built once, on first access, so a job lists only the files it reads."""

    def __init__(
        self, names: Iterable[str], build: Builder, source: Builder | None = None
    ):
        self._frames: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._planning = {name: Lock() for name in self._frames}
        self._build = build
        self._source = source or self.__getitem__

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> LazyTables:
        """Wrap a mapping of existing DataFrames."""
        return cls(tables, tables.__getitem__)

    def source(self, name: str) -> DataFrame:
        """Return a table's stored source rows, which have roughly the same keys and can be read without a shuffle."""
        return self._source(name)

    def replacing(self, **overrides: DataFrame) -> LazyTables:
        """Return a new mapping with the given tables replaced or added."""

        def with_overrides(fallback: Builder) -> Builder:
            return lambda name: overrides[name] if name in overrides else fallback(name)

        return LazyTables(
            [*self, *overrides],
            with_overrides(self.__getitem__),
            with_overrides(self.source),
        )

    def __getitem__(self, name: str) -> DataFrame:
        with self._planning[name]:
            if self._frames[name] is None:
                self._frames[name] = self._build(name)
            return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self._frames

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

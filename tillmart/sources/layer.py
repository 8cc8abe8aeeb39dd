"""A storage layer of Parquet tables that follows the write-audit-publish pattern.

Every write goes to a new folder that is not yet visible to readers. Publishing records each table's folders
in a single small manifest file. As a result, readers never see a partial write, related tables are updated
atomically, and a job can read the table it is replacing. Nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from tillmart.frames import LazyTables
from tillmart.operators.clustering import cluster_by
from tillmart.operators.joins import lookup_join
from tillmart.operators.sieve import bloom_semi_join, bloom_anti_join
from tillmart.sources.files import Folder, Journal
from tillmart.sources.scratch import COMPRESSION, make_scratch_path
from tillmart.sources.sizes import fits_broadcast_threshold

LOAD_ID_COLUMN = "load_id"
TOMBSTONE_COLUMN = "is_removed"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotLoaded(LookupError):
    """Raised when a table has no published load."""


class ConcurrentLoadError(RuntimeError):
    """Raised when another job published the table after this job started writing it."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after its ``load``-th write, made up of the rows in ``folders`` and ``changes``.

    A change record supersedes rows with the same ``key`` in all earlier loads. ``order_by`` holds the SQL
    expressions used to cluster rows whenever the table or one of its partitions is written in full.
    """

    table: str
    schema: str = ""
    load: int = 0
    folders: Sequence[str] = ()
    partition_by: str | None = None
    key: str | None = None
    key_is_unique: bool = True
    changes: Sequence[str] = ()
    order_by: Sequence[str] = ()

    def load_folders(self) -> set[str]:
        """Return the load folders that this version references."""
        return set(map(_get_load_folder, [*self.folders, *self.changes]))

    def of_loads(self, loads: Collection[str]) -> Version:
        """Return a copy of this version restricted to the given loads."""
        folders, changes = (
            [path for path in paths if _get_load_folder(path) in loads]
            for paths in (self.folders, self.changes)
        )
        return replace(self, folders=folders, changes=changes)


class Layer:
    """A set of tables under one folder. ``stage*`` methods write rows; :meth:`publish` makes them visible.

    Layers with the same ``root`` folder share a manifest, so they can be updated in a single transaction.
    """

    def __init__(self, spark: SparkSession, path: str, root: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.root = (root or path).rstrip("/")
        self._section = self.path.removeprefix(self.root).strip("/")
        self._journal = Journal(spark, f"{self.root}/_published")
        self._folder_of = cache(lambda table: Folder(spark, f"{self.path}/{table}"))

    @classmethod
    def of_warehouse(cls, spark: SparkSession, root: str, name: str) -> Layer:
        """Return the named layer of the warehouse at ``root``. It is empty if the warehouse does not exist."""
        return cls(spark, f"{root.rstrip('/')}/{name}", root)

    @classmethod
    def temporary(cls, spark: SparkSession, name: str) -> Layer:
        """Create an empty layer in the shared checkpoint folder that lasts until the application ends."""
        return cls.of_warehouse(spark, make_scratch_path(spark, "warehouse"), name)

    def transaction(self) -> AbstractContextManager[None]:
        """Atomically commit everything published in the block, across all layers that share this root."""
        return self._journal.transaction()

    def create(self, schemas: Mapping[str, str]) -> None:
        """Create the layer if it does not exist, and declare the schemas that later loads must match."""
        self._update(
            lambda state: {
                **state,
                "declared": {**state.get("declared", {}), **schemas},
            }
        )

    def versions(self) -> dict[str, Version]:
        """Return the published version of every table."""
        return {
            name: Version(**entry)
            for name, entry in self._state().get("tables", {}).items()
        }

    def version(self, table: str) -> Version:
        """Return the published version, or an empty one with the declared schema before the first load."""
        return self.versions().get(table) or Version(table, self._declared(table))

    def notes(self) -> dict:
        """Return the metadata that jobs have published alongside their tables."""
        return self._state().get("notes", {})

    def tables(self) -> LazyTables:
        """Return a snapshot of all published tables, unaffected by later loads."""
        versions = self.versions()
        if not versions:
            raise TableNotLoaded(f"nothing is loaded in {self.path}")

        def scan_unmerged(name: str) -> DataFrame:
            return self._scan(
                name,
                versions[name].schema,
                [*versions[name].folders, *versions[name].changes],
            )

        return LazyTables(
            versions,
            lambda name: self.open(versions[name]),
            source=cache(scan_unmerged),
        )

    def read(self, table: str) -> DataFrame:
        """Read the published version of a table."""
        version = self.version(table)
        if not version.load:
            raise TableNotLoaded(f"{table} is not loaded in {self.path}")
        return self.open(version)

    def open(self, version: Version) -> DataFrame:
        """Read a published or staged version, merging its change records on read.

        If the changed keys are too large to broadcast, a Bloom filter lets unaffected rows skip the shuffle.
        """
        base_df = self._scan(version.table, version.schema, version.folders)
        if not version.changes:
            return base_df.drop(LOAD_ID_COLUMN)
        changes = self._scan(
            version.table,
            f"{version.schema}, {TOMBSTONE_COLUMN} boolean",
            version.changes,
        )
        latest_changes = changes.groupBy(version.key).agg(
            F.max(LOAD_ID_COLUMN).alias("_last")
        )
        skip_bloom_filter = not version.folders or fits_broadcast_threshold(
            latest_changes
        )
        candidates = (
            base_df
            if skip_bloom_filter
            else bloom_semi_join(base_df, changes, version.key)
        )
        combined = candidates.union(
            changes.where(~col(TOMBSTONE_COLUMN)).select(base_df.columns)
        )
        if version.key_is_unique:
            joined = combined.join(latest_changes, version.key, "left")
        else:
            joined = lookup_join(combined, latest_changes, version.key, source=combined)
        current = joined.where(
            isnull("_last") | (col(LOAD_ID_COLUMN) >= col("_last"))
        ).select(base_df.columns)
        return (
            current
            if skip_bloom_filter
            else current.union(bloom_anti_join(base_df, changes, version.key))
        ).drop(LOAD_ID_COLUMN)

    def stage(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        order_by: Sequence[str] = (),
    ) -> Version:
        """Stage a full replacement of a table, optionally partitioned and clustered."""
        load = self.version(table).load + 1
        if declared_schema := self._declared(table):
            _validate_schema(table, rows, declared_schema, optional=partition_by)
        folders = self._write(
            table, load, _apply_clustering(rows, order_by), partition_by
        )
        return Version(
            table,
            _format_schema_ddl(rows),
            load,
            folders,
            partition_by,
            order_by=list(order_by),
        )

    def stage_append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> Version:
        """Stage an append to a table. ``partition_by`` is only honored on the first load."""
        version = self._successor(table, rows)
        partition_by = partition_by if version.load == 1 else version.partition_by
        new_folders = self._write(table, version.load, rows, partition_by)
        return replace(
            version, folders=[*version.folders, *new_folders], partition_by=partition_by
        )

    def stage_partitions(
        self, table: str, rows: DataFrame, column: str, dates: Iterable[date | None]
    ) -> Version:
        """Stage an overwrite of the partitions in ``rows``. Partitions in ``dates`` with no new rows are emptied."""
        version = self._successor(table, rows)
        if version.load > 1 and version.partition_by != column:
            raise ValueError(f"{table} is not partitioned by {column}")
        new_folders = self._write(
            table, version.load, _apply_clustering(rows, version.order_by), column
        )
        replaced = {f"{column}={day or NULL_PARTITION}" for day in dates} | set(
            map(_get_partition_folder, new_folders)
        )
        retained_folders = [
            folder
            for folder in version.folders
            if _get_partition_folder(folder) not in replaced
        ]
        return replace(
            version, folders=[*retained_folders, *new_folders], partition_by=column
        )

    def stage_changes(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        removed: Column | None = None,
        key_is_unique: bool = True,
    ) -> Version:
        """Stage an upsert that replaces all stored rows with a matching key. Keys must not be null.

        Rows matching ``removed`` are tombstones that delete their key. Only the changes are written, at any table size.
        """
        version = self._successor(table, rows)
        if version.partition_by:
            raise ValueError(f"{table} is partitioned; replace its partitions instead")
        if version.changes and version.key != key:
            raise ValueError(
                f"{table} has changes by {version.key}; compact it before changing it by {key}"
            )
        flagged = rows.withColumn(
            TOMBSTONE_COLUMN,
            lit(False) if removed is None else removed.eqNullSafe(True),
        )
        new_folders = self._write(table, version.load, flagged)
        return replace(
            version,
            key=key,
            key_is_unique=key_is_unique,
            changes=[*version.changes, *new_folders],
        )

    def publish(
        self,
        *versions: Version,
        notes: Mapping[str, object] | None = None,
        withdraw: Collection[str] = (),
    ) -> None:
        """Atomically publish staged versions, record ``notes`` and unpublish the tables in ``withdraw``."""

        def apply_versions(state: dict) -> dict:
            tables = {
                name: entry
                for name, entry in state.get("tables", {}).items()
                if name not in withdraw
            }
            for version in versions:
                if tables.get(version.table, {}).get("load", 0) != version.load - 1:
                    raise ConcurrentLoadError(
                        f"{version.table} in {self.path} changed while it was being written"
                    )
                tables[version.table] = asdict(version)
            return {
                **state,
                "tables": tables,
                "notes": {**state.get("notes", {}), **(notes or {})},
            }

        self._update(apply_versions)

    def refresh(self, table: str, rows: DataFrame) -> DataFrame:
        """Fully refresh a table and return its stored rows."""
        version = self.stage(table, rows)
        self.publish(version)
        return self.open(version)

    def compact(self, table: str) -> None:
        """Compact a table's appends and changes into well-sized files, preserving partitioning and clustering.

        The new files are published only if their row count and checksum match the original.
        """
        version = self.version(table)
        rows = self.open(version)
        output_df = rows if version.order_by else _rebalance(rows, version)
        compacted = self.stage(table, output_df, version.partition_by, version.order_by)
        if _compute_checksum(self.open(compacted)) != _compute_checksum(rows):
            raise OSError(
                f"the compacted files of {table} in {self.path} do not hold the same rows"
            )
        self.publish(compacted)

    def merge_recent(self, table: str, num_loads: int) -> None:
        """Compact the last ``num_loads`` loads, adding earlier ones while each is no larger than the running total.

        This limits write amplification at any table size: a row is rewritten only when the merged data has doubled.
        """
        version = self.version(table)
        folder = self._folder_of(table)
        loads = sorted(version.load_folders())
        retained_loads = loads[:-num_loads]
        merged_bytes = sum(map(folder.bytes_in, loads[-num_loads:]))
        while (
            retained_loads
            and (load_bytes := folder.bytes_in(retained_loads[-1])) <= merged_bytes
        ):
            merged_bytes += load_bytes
            retained_loads.pop()
        if not retained_loads:
            self.compact(table)
            return

        recent = version.of_loads(loads[len(retained_loads) :])
        retained = version.of_loads(retained_loads)
        rows = self.open(recent)
        with self.transaction():
            self.publish(replace(retained, load=version.load + 1))
            if recent.changes:
                changed_keys = (
                    self._scan(table, version.schema, recent.changes)
                    .select(version.key)
                    .distinct()
                )
                tombstones = changed_keys.to(StructType.fromDDL(version.schema))
                self.publish(
                    self.stage_changes(
                        table, tombstones, version.key, lit(True), version.key_is_unique
                    )
                )
            output_df = (
                _apply_clustering(rows, version.order_by)
                if version.order_by
                else _rebalance(rows, version)
            )
            self.publish(self.stage_append(table, output_df))

    def remove_own_superseded(self) -> None:
        """Delete superseded loads written by this instance. Loads from other runs are listed but never deleted."""
        for table, version in self.versions().items():
            self._folder_of(table).remove_own(partial(_is_superseded, version))

    def superseded_paths(self) -> list[str]:
        """List the unreferenced folders of superseded or abandoned loads, for use by a retention job."""
        return [
            f"{self.path}/{table}/{name}"
            for table, version in self.versions().items()
            for name in self._folder_of(table).names(f"{LOAD_ID_COLUMN}=*")
            if _is_superseded(version, name)
        ]

    def _state(self) -> dict:
        return self._journal.read().get(self._section, {})

    def _update(self, update_fn: Callable[[dict], dict]) -> None:
        self._journal.update(
            lambda layers: {
                **layers,
                self._section: update_fn(layers.get(self._section, {})),
            }
        )

    def _declared(self, table: str) -> str:
        return self._state().get("declared", {}).get(table, "")

    def _successor(self, table: str, rows: DataFrame) -> Version:
        current = self.version(table)
        if current.schema:
            _validate_schema(table, rows, current.schema)
        return replace(
            current,
            schema=current.schema or _format_schema_ddl(rows),
            load=current.load + 1,
        )

    def _write(
        self, table: str, load: int, rows: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        folder = self._folder_of(table).new_name(_format_load_prefix(load))
        path = f"{self.path}/{table}/{folder}"
        rows.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
        if not partition_by:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, path).names(f"{partition_by}=*")
        ]

    def _scan(self, table: str, schema: str, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType.fromDDL(f"{schema}, {LOAD_ID_COLUMN} string")
        if not folders:
            return self.spark.range(0).to(read_schema).limit(0)
        base_path = f"{self.path}/{table}"
        reader = self.spark.read.schema(read_schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            read_schema.names
        )


def _apply_clustering(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return cluster_by(rows, *order_by) if order_by else rows


def _rebalance(rows: DataFrame, version: Version) -> DataFrame:
    return rows.hint("rebalance", *filter(None, [version.partition_by]))


def _compute_checksum(rows: DataFrame) -> tuple:
    return tuple(
        rows.agg(count("*"), F.sum(xxhash64("*").cast("decimal(20,0)"))).first()
    )


def _is_superseded(current: Version, load_folder: str) -> bool:
    return (
        load_folder not in current.load_folders()
        and load_folder < _format_load_prefix(current.load + 1)
    )


def _format_load_prefix(load: int) -> str:
    return f"{LOAD_ID_COLUMN}={load:09d}"


def _get_load_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _get_partition_folder(folder: str) -> str:
    return folder.rpartition("/")[2]


def _format_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {type_name}" for name, type_name in rows.dtypes)


def _validate_schema(
    table: str, rows: DataFrame, schema: str, optional: str | None = None
) -> None:
    expected = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    }
    if mismatches := sorted(
        column for column in expected ^ set(rows.dtypes) if column[0] != optional
    ):
        raise ValueError(
            f"the rows do not have the schema of {table}; they differ in {mismatches}"
        )

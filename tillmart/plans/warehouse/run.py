"""Orchestrate the stage-by-stage load of a warehouse stored under a single root directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillmart.frames import LazyTables
from tillmart.functions.arithmetic import total
from tillmart.operators.aggregates import union_by_name
from tillmart.plans.bronze.deliveries import land_new_files
from tillmart.plans.bronze.load import load_bronze
from tillmart.plans.gold.load import load_gold
from tillmart.plans.gold.star import without_canceled
from tillmart.plans.incremental.deliveries import apply_deliveries
from tillmart.plans.incremental.history import (
    HISTORY,
    extend_history,
    initialize_history,
)
from tillmart.plans.incremental.orders import (
    LOG_COLUMNS,
    land_updates,
    latest_orders,
    upsert_orders,
)
from tillmart.plans.incremental.star import apply_changes
from tillmart.plans.quality.checks import QUALITY_TABLES, run_quality_checks
from tillmart.plans.reports.dashboard import (
    CONTROL_COLUMNS,
    dashboard_reports,
    refresh_dashboard,
)
from tillmart.plans.segmentation.snapshot import refresh_snapshot
from tillmart.plans.silver.load import load_silver
from tillmart.plans.warehouse.audit import control_figures
from tillmart.schemas import EXTRACTS, SNAPSHOT, STAR_TABLES
from tillmart.session import run_in_parallel, job_pool
from tillmart.sources.files import Journal
from tillmart.sources.landed import read_raw_tables
from tillmart.sources.layer import Layer, TableNotLoaded, Version
from tillmart.sources.metastore import register_layer
from tillmart.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "quality", "gold", "reports")

# Pipeline stages in execution order, each mapped to its target layer and the tables it publishes.
STAGES = {
    "bronze": ("bronze", [table.raw_name for table in EXTRACTS.values()]),
    "silver": ("silver", list(EXTRACTS)),
    "quality": ("quality", list(QUALITY_TABLES)),
    "gold": ("gold", list(STAR_TABLES)),
    "snapshot": ("gold", [SNAPSHOT.name]),
    "dashboard": ("reports", list(CONTROL_COLUMNS)),
}


@dataclass(frozen=True)
class Load:
    """Configuration for a warehouse load.

    ``csv_paths`` locates the extracts for the bronze stage. If ``landed_dir`` is set, the silver stage reads
    landed Parquet tables from there instead of the bronze layer. A ``strict`` load fails on duplicate keys
    and strings over their maximum length.
    """

    csv_paths: Mapping[str, str] | None = None
    landed_dir: str | None = None
    stages: Sequence[str] = tuple(STAGES)
    best_score: int = 1
    clustered: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.stages) - set(STAGES):
            raise ValueError(f"unknown stages: {sorted(unknown)}")
        if "bronze" in self.stages and (self.landed_dir or not self.csv_paths):
            raise ValueError("the bronze stage needs csv_paths and no landed_dir")


class Warehouse:
    """A warehouse with five layers and a run log.

    Each stage reads only the stored output of earlier stages and publishes atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.layers = {name: Layer.of_warehouse(spark, path, name) for name in LAYERS}
        self._runs = Journal(spark, f"{path}/_runs")

    def run(self, load: Load) -> None:
        """Run a load from its first stage."""
        self._start_run(load=asdict(load), finished={}, drafts={})
        self._run_remaining_stages()

    def resume(self) -> None:
        """Resume the last load using only the run log, skipping finished stages.

        Star tables that were fully staged but not yet published are reused rather than rewritten.
        """
        if not self._runs.read():
            raise TableNotLoaded("no load has been started in this warehouse")
        if self.remaining_stages():
            self._start_run()
            self._run_remaining_stages()

    def refresh(
        self, updates: DataFrame | None = None, files: DataFrame | None = None
    ) -> None:
        """Incrementally apply an order change log, delivered files, or both, to every layer including the dashboard.

        The refresh is atomic: readers never see partial results, and an interrupted refresh can be retried. Change
        logs and files may arrive out of order and more than once. Existing surrogate keys are preserved.
        """
        self._require_finished_load()
        bronze, silver, quality, gold, _ = self.layers.values()
        with (
            scratch_scope(self.spark),
            gold.transaction(),
            job_pool(self.spark) as submit,
        ):
            futures, updated_orders = [], None
            landing_future = (
                None if files is None else submit(land_new_files, files, bronze)
            )
            if updates is not None:
                latest_updates = land_updates(updates, bronze)
                upsert_orders(latest_updates, silver)
                updated_orders = materialize(
                    latest_orders(latest_updates).drop(*LOG_COLUMNS)
                )
                if silver.version(HISTORY).load:
                    futures.append(submit(extend_history, updates, silver))
            if landing_future:
                apply_deliveries(landing_future.result(), silver, gold, updated_orders)
            elif updated_orders is not None:
                apply_changes(updated_orders, gold)
            futures += [
                submit(run_quality_checks, silver.tables(), quality),
                submit(self._refresh_dashboard),
            ]
            for future in futures:
                future.result()

    def keep_order_history(self) -> None:
        """Initialize the ``order_history`` table from the current silver orders.

        Every later refresh extends it. A full load does not, since extracts have no change timestamps.
        """
        initialize_history(self.layers["silver"].read("orders"), self.layers["silver"])

    def report(self, name: str, exclude_canceled: bool = False) -> DataFrame:
        """Build one dashboard report from the stored star schema and snapshot, without rescoring customers."""
        star = self._star_with_snapshot()
        return dashboard_reports(
            without_canceled(star) if exclude_canceled else star, star[SNAPSHOT.name]
        )[name]

    def tidy(self, min_loads: int = 2) -> list[str]:
        """Compact every table with at least ``min_loads`` load directories, preserving its rows and layout.

        Superseded directories written by this instance are then deleted. The remaining superseded paths are
        returned instead, since only their owner knows when they are no longer being read.
        """
        layers = self.layers.values()
        compaction_tasks = [
            partial(layer.compact, table)
            for layer in layers
            for table, version in layer.versions().items()
            if len(version.load_folders()) >= min_loads
        ]
        run_in_parallel(self.spark, lambda task: task(), compaction_tasks)
        for layer in layers:
            layer.remove_own_superseded()
        return [path for layer in layers for path in layer.superseded_paths()]

    def control_figures(self) -> DataFrame:
        """Return the current row counts and amounts for the star schema, quality report, segments and reports."""
        return control_figures(self.layers)

    def remaining_stages(self) -> list[str]:
        """Return the unfinished stages of the last load, in execution order."""
        state = self._runs.read()
        requested_stages = state["load"]["stages"] if state else ()
        return [
            stage
            for stage in STAGES
            if stage in requested_stages and stage not in state["finished"]
        ]

    def status(self) -> DataFrame:
        """Return each table of the last load's finished stages, with its row count and the run that finished it."""
        finished_stages = self._runs.read().get("finished")
        if not finished_stages:
            raise TableNotLoaded("no stage of the last load has finished")
        counts = []
        for stage, run_number in finished_stages.items():
            layer, tables = STAGES[stage]
            for table in tables:
                agg_exprs = lit(stage), lit(table), count("*"), lit(run_number)
                count_df = self.layers[layer].read(table).agg(*agg_exprs)
                counts.append(
                    count_df.toDF(
                        "stage_name", "table_name", "row_count", "finished_in_run"
                    )
                )
        return union_by_name(counts)

    def segment_totals(self) -> DataFrame:
        """Return the customer count, order count and monetary value per segment of the stored snapshot."""
        return (
            self.layers["gold"]
            .read(SNAPSHOT.name)
            .groupBy("segment_name", "snapshot_date")
            .agg(
                count("*").alias("customers"),
                F.sum("frequency_orders").alias("orders"),
                total("monetary_value").alias("monetary_value"),
            )
        )

    def register_views(self) -> None:
        """Register every stored table as a temporary view named ``<layer>_<table>`` for use in ``spark.sql``."""
        for name, layer in self.layers.items():
            for table, version in layer.versions().items():
                layer.open(version).createOrReplaceTempView(f"{name}_{table}")

    def register_schemas(self, prefix: str = "") -> list[str]:
        """Register every stored table in the Spark catalog as ``<prefix><layer>.<table>``, visible to all its users."""
        return [
            view
            for name, layer in self.layers.items()
            for view in register_layer(layer, prefix + name)
        ]

    def _require_finished_load(self) -> None:
        if unfinished := self.remaining_stages():
            raise RuntimeError(
                f"resume the last load first; it still lacks {', '.join(unfinished)}"
            )

    def _star_with_snapshot(self) -> LazyTables:
        star = self.layers["gold"].tables()
        if SNAPSHOT.name not in star:
            raise TableNotLoaded(
                "the star has no snapshot; run the snapshot stage first"
            )
        return star

    def _refresh_dashboard(self) -> None:
        star = self._star_with_snapshot()
        refresh_dashboard(star, star[SNAPSHOT.name], self.layers["reports"])

    def _start_run(self, **overrides: object) -> None:
        self._runs.update(
            lambda state: {**state, **overrides, "run": state.get("run", 0) + 1}
        )

    def _finish(self, stage: str) -> None:
        self._runs.update(
            lambda state: {
                **state,
                "finished": {**state["finished"], stage: state["run"]},
            }
        )

    def _stage_once(self, table: str, write: Callable[[str], Version]) -> Version:
        """Stage a star table and record it in the run log.

        If this load already staged it and no silver or gold table has been published since, reuse that version.
        """
        versions = [
            version
            for name in ("silver", "gold")
            for version in self.layers[name].versions().values()
        ]
        fingerprint = sorted(
            [version.table, version.load, max(version.load_folders(), default="")]
            for version in versions
        )
        staged_entry = self._runs.read().get("drafts", {}).get(table)
        if staged_entry and staged_entry["basis"] == fingerprint:
            return Version(**staged_entry["version"])
        staged_version = write(table)
        staged_entry = {"basis": fingerprint, "version": asdict(staged_version)}
        self._runs.update(
            lambda state: {
                **state,
                "drafts": {**state.get("drafts", {}), table: staged_entry},
            }
        )
        return staged_version

    def _run_remaining_stages(self) -> None:
        load = Load(**self._runs.read()["load"])
        for stage in self.remaining_stages():
            log.info("running the %s stage", stage)
            with scratch_scope(self.spark):
                self._run_stage(stage, load)
            self._finish(stage)

    def _run_stage(self, stage: str, load: Load) -> None:
        bronze, silver, quality, gold, _ = (self.layers[name] for name in LAYERS)
        match stage:
            case "bronze":
                load_bronze(load.csv_paths, bronze)
            case "silver":
                raw_tables = (
                    read_raw_tables(self.spark, load.landed_dir)
                    if load.landed_dir
                    else bronze.tables()
                )
                load_silver(raw_tables, silver, load.strict)
            case "quality":
                run_quality_checks(silver.tables(), quality)
            case "gold":
                load_gold(silver.tables(), gold, load.clustered, self._stage_once)
            case "snapshot":
                refresh_snapshot(gold.tables(), gold, load.best_score)
            case "dashboard":
                self._refresh_dashboard()

"""A layered Parquet warehouse with checked, versioned view snapshots.

Layout under one root folder (any URI Spark can write, normally shared
storage)::

    <root>/bronze/<table>          raw tables, replaced on every load
    <root>/bronze/_quarantine/<t>  rows a load set aside
    <root>/silver/<table>          transformed tables
    <root>/analytics/<table>       rebuilt mart tables
    <root>/analytics/<view>/v00001-<attempt>  snapshots of a published view
    <root>/analytics/_duplicates/<view>/...   repeated keys that blocked a snapshot
    <root>/_log                    append-only log of snapshot events

A view is published by writing a new snapshot folder, checking its key, and
only then appending a ``published`` event to the log and re-pointing the
catalog view.  Readers of the previous snapshot are never interrupted: old
folders stay in place, and a failed check leaves the previous snapshot
published.  One writer per warehouse is assumed.

Each layer is also a catalog namespace, and tables and views are registered
there (``bronze.crm_sales_details``, ``analytics.daily_sales`` and so on) so
SQL users can query them by name.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.keys import duplicate_keys

LAYERS = ("bronze", "silver", "gold", "analytics")

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("view_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir``.  Only when the session names
    none is one chosen under the session's warehouse folder, and set as the
    checkpoint folder so that later lineage cuts land there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared work root."""
    return f"{work_root(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def holds_no_data(error: AnalysisException) -> bool:
    """Whether reading failed because the path is missing or an empty folder."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset exists at ``path``; other read errors are raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if holds_no_data(error):
            return False
        raise


class LogEvent(NamedTuple):
    view_name: str
    version: int
    event: str
    path: str
    batch_id: str | None
    logged_at: _dt.datetime


@dataclass
class Publication:
    """Outcome of publishing one view snapshot."""

    view_name: str
    version: int
    path: str
    published: bool
    duplicates: DataFrame | None
    previous_path: str | None


class Warehouse:
    """Raw, transformed and published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = "", register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix
        self.register = register
        self._events: list | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A warehouse in a new folder under the session's shared work root.

        Its namespaces are named after the folder, so runs side by side do
        not replace each other's tables.
        """
        root = fresh_folder(spark, label)
        return cls(spark, root, namespace_prefix=root.rsplit("/", 1)[1].replace("-", "_") + "_")

    # -- layout -------------------------------------------------------------

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/bronze/_quarantine/{name}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def create_layers(self) -> list[str]:
        """Create the layer namespaces; running it again changes nothing."""
        names = {layer: self.namespace(layer) for layer in LAYERS}
        if self.register:
            for layer, name in names.items():
                self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}` LOCATION '{self.root}/{layer}'")
        return list(names.values())

    # -- tables ---------------------------------------------------------------

    def replace_table(self, layer: str, name: str, df: DataFrame, ddl: str | None = None) -> DataFrame:
        """Drop and redefine ``layer.name`` and fill it with ``df``.

        The table's files are overwritten, so a rerun replaces and never
        appends.  With ``ddl`` (a column list such as ``"a BIGINT, b
        VARCHAR(50)"``) the catalog table is declared with those types before
        the rows are inserted, and Spark enforces them on write.
        """
        path = self.path(layer, name)
        if self.register:
            self.create_layers()
            qualified = f"`{self.namespace(layer)}`.`{name}`"
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            if ddl is not None:
                self.spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet LOCATION '{path}'")
                df.write.insertInto(qualified, overwrite=True)
                return self.spark.table(qualified)
            df.write.mode("overwrite").parquet(path)
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
            return self.spark.table(qualified)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read_table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    # -- snapshot log ---------------------------------------------------------

    def log(self) -> DataFrame:
        if path_exists(self.spark, self.log_path):
            return self.spark.read.parquet(self.log_path)
        return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _all_events(self) -> list:
        # The log holds a few rows per published version; it is read once per
        # Warehouse object and then kept current by this (single) writer.
        if self._events is None:
            self._events = [tuple(r) for r in self.log().collect()]
        return self._events

    def _append_log(self, view: str, version: int, event: str, path: str, batch_id: str | None) -> None:
        row = (view, version, event, path, batch_id, _dt.datetime.now())
        self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._all_events().append(row)

    def events(self, view: str) -> list[LogEvent]:
        """All logged events of one view, oldest first."""
        rows = [LogEvent(*r) for r in self._all_events() if r[0] == view]
        return sorted(rows, key=lambda r: (r.version, r.logged_at))

    def batch_events(self, batch_id: str) -> list[LogEvent]:
        return [LogEvent(*r) for r in self._all_events() if r[4] == batch_id]

    def published_path(self, view: str) -> str | None:
        """Folder of the snapshot the view currently shows, if any."""
        published = [r for r in self.events(view) if r.event == "published"]
        return published[-1].path if published else None

    def read_view(self, view: str) -> DataFrame:
        path = self.published_path(view)
        if path is None:
            raise LookupError(f"view {view} has never been published")
        return self.spark.read.parquet(path)

    # -- publishing -----------------------------------------------------------

    def write_snapshot(self, view: str, df: DataFrame, layout: list[str] | None = None, batch_id: str | None = None):
        """Write a new snapshot folder of ``view`` and log it; not yet published."""
        versions = [r.version for r in self.events(view)]
        version = (max(versions) if versions else 0) + 1
        # Each attempt has a folder of its own: one that stopped part way is never met again.
        path = f"{self.path('analytics', view)}/v{version:05d}-{uuid.uuid4().hex[:8]}"
        out = df
        if layout:
            # The row hash spreads rows with equal layout values over several files.
            order = [*layout, F.xxhash64(*df.columns)]
            out = out.repartitionByRange(*order).sortWithinPartitions(*order)
        out.write.mode("errorifexists").parquet(path)
        self._append_log(view, version, "written", path, batch_id)
        return version, path

    def publish(
        self,
        view: str,
        df: DataFrame,
        key: list[str] | None = None,
        layout: list[str] | None = None,
        batch_id: str | None = None,
    ) -> Publication:
        """Write, check and (if the key holds) publish a snapshot of ``view``.

        Duplicate non-NULL key values block publishing; the previous snapshot
        then stays published; the duplicates are written beside it and returned.
        """
        previous = self.published_path(view)
        version, path = self.write_snapshot(view, df, layout, batch_id)
        snapshot = self.spark.read.parquet(path)
        duplicates = None
        ok = True
        if key:
            duplicates = duplicate_keys(snapshot, key)
            ok = duplicates.limit(1).count() == 0
        if ok:
            self._append_log(view, version, "published", path, batch_id)
            self.point_view(view, path)
        else:
            blocked = f"{self.path('analytics', '_duplicates')}/{path.removeprefix(self.path('analytics', ''))}"
            duplicates.write.parquet(blocked)
            duplicates = self.spark.read.parquet(blocked)
            self._append_log(view, version, "rejected", path, batch_id)
        return Publication(view, version, path, ok, duplicates, previous)

    def log_merge(self, table: str, path: str, batch_id: str) -> None:
        """Record that a batch's merged table is complete."""
        self._append_log(table, 0, "merged", path, batch_id)

    def point_view(self, view: str, path: str) -> None:
        """Make the catalog view show a snapshot; doing so again changes nothing."""
        if not self.register:
            return
        self.create_layers()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.namespace('analytics')}`.`{view}` AS "
            f"SELECT * FROM parquet.`{path}`"
        )

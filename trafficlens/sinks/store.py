"""A Parquet table store with atomic multi-table commits.

Plain Parquet cannot be updated in place: an interrupted overwrite loses the table. Changes are
therefore written to new folders, and a small commit manifest, written last, lists the live ones::

    <store>/<table>/write=<id>[/<column>=<value>]/part-*.parquet
    <store>/commits/<version>.json

Jobs append partial aggregates and merge them on read, so ingestion cost scales with batch size.
A store supports one writer at a time and any number of readers.
"""

import copy
import json
import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficlens.execution import observe_metrics, partitioned_writer, scratch_scope
from trafficlens.filesystem import Location, ManagedFolder, escape_glob

# Compact a size tier once it has this many writes. Writes at or above the row limit are skipped.
FOLD_WRITES = 8
COMPACTION_ROW_LIMIT = 100_000_000

# Target rows per task when merging the partial aggregates of a large table.
ROWS_PER_TASK = 1_000_000

# Grace period for readers to finish with a folder superseded by compaction.
GRACE_SECONDS = 3600

# Folders written by this run: store root -> folder path -> (write folder, time last in use).
_local_writes: dict[str, dict[str, tuple[ManagedFolder, float]]] = defaultdict(dict)

Transform = Callable[[DataFrame], DataFrame]


class TableStore:
    """A snapshot of the tables under a root folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = Location(spark, folder)
        commits = (self.root / "commits").entries()
        self._state = {"version": 0, "batch_id": -1, "rows_written": 0, "tables": {}}
        if commits:
            self._state = json.loads(Location(spark, commits[-1].path).read_text())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def batch_id(self) -> int:
        """The ID of the last committed streaming batch, or -1 if there is none."""
        return self._state["batch_id"]

    @property
    def rows_written(self) -> int:
        """The total number of rows written across all commits, including rewrites."""
        return self._state["rows_written"]

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def folders(self, table: str) -> list[str]:
        """List a table's live folders: one per write and top-level partition value."""
        return list(self._state["tables"][table]["folders"])

    def row_count(self, table: str) -> int:
        """Sum the row counts of a table's live writes from commit metadata; 0 if there are none."""
        return (
            sum(self._state["tables"][table]["rows"].values()) if table in self else 0
        )

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is missing and ``like`` is given, return an empty one with that schema."""
        if table in self:
            return self.read_folders(table, self.folders(table))
        if like is None:
            raise FileNotFoundError(f"{self.root} holds no table {table}")
        return self.spark.read.schema(like.schema).parquet()

    def read_by_key(self, table: str, *keys: str) -> DataFrame:
        """Read partial aggregates so that they can be merged by ``keys`` in tasks of bounded size.

        Map-side aggregation barely reduces these rows, and file size is a poor proxy for row count.
        Large tables are therefore repartitioned first, based on their committed row counts.
        """
        df = self.read(table)
        num_tasks = math.ceil(self.row_count(table) / ROWS_PER_TASK)
        return (
            df.repartition(num_tasks, *keys)
            if num_tasks > self.spark.sparkContext.defaultParallelism
            else df
        )

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read a subset of a table's :meth:`folders`."""
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        base = self.root / table
        reader = self.spark.read.schema(schema).option("basePath", base.path)
        return reader.parquet(
            *(escape_glob(f"{base}/{name}") for name in folders)
        ).select(*schema.names)

    def compact(self, table: str, combine: Transform | None = None) -> None:
        """Compact an entire table into a few large files."""
        with self.change() as txn:
            txn.rewrite(table, self.folders(table), combine)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for the operator's retention job."""
        unused, live_paths = [], self._live_paths()
        for write_dir in (
            entry
            for table in self._state["tables"]
            for entry in (self.root / table).entries()
        ):
            partition_paths = [
                subdir.path for subdir in Location(self.spark, write_dir.path).folders()
            ]
            unused += [
                path
                for path in partition_paths or [write_dir.path]
                if path not in live_paths
            ]
        return unused

    def free_own_folders(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete unreferenced folders after the grace period, but only those written by this run."""
        if self._commit(self.version + 1).exists():
            raise FileExistsError(f"{self.root} has changed since it was opened")
        own_folders = _local_writes[self.root.path]
        live_paths = self._live_paths()
        now = time.monotonic()
        for path, (write_dir, last_used) in list(own_folders.items()):
            last_used = math.inf if path in live_paths else min(last_used, now)
            own_folders[path] = write_dir, last_used
            if now - last_used >= grace_seconds:
                write_dir.remove(write_dir.relative(path))
                del own_folders[path]

    @contextmanager
    def change(self, batch_id: int | None = None) -> Iterator["Change"]:
        """Open a transaction whose writes commit atomically if the block exits without an error.

        Scratch tables created inside the block are removed on exit.
        """
        with scratch_scope(self.root / "_staging", "change") as staging_dir:
            state = copy.deepcopy(self._state)
            yield Change(self, state)
            state.update(
                version=self.version + 1,
                batch_id=self.batch_id if batch_id is None else batch_id,
            )
            manifest = staging_dir / "commit.json"
            manifest.create_text(json.dumps(state))
            manifest.move_to(self._commit(state["version"]))
            self._state = state
        self.free_own_folders()

    def _commit(self, version: int) -> Location:
        return self.root / f"commits/{version:012d}.json"

    def _live_paths(self) -> set[str]:
        tables = self._state["tables"]
        return {
            f"{self.root}/{table}/{name}"
            for table in tables
            for name in self.folders(table)
        }


class Change:
    """The pending writes of a transaction. ``store`` serves the previous snapshot until it commits."""

    def __init__(self, store: TableStore, state: dict):
        self.store = store
        self._state, self._tables = state, state["tables"]

    def append(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Append rows to a table and return a DataFrame backed by the written files."""
        write_name = f"write={self.store.version + 1}-{uuid.uuid4().hex}"
        write_dir = ManagedFolder(self.store.root / f"{table}/{write_name}")
        observed_df, observation = observe_metrics(df, rows=F.count("*"))
        with partitioned_writer(observed_df, *partition_by) as writer:
            writer.mode("append").parquet(write_dir.path)
        folders = (
            [f"{write_name}/{subdir.name}" for subdir in write_dir.folders()]
            if partition_by
            else [write_name]
        )
        for folder in folders or [write_name]:
            _local_writes[self.store.root.path][
                f"{self.store.root}/{table}/{folder}"
            ] = (write_dir, math.inf)

        metadata = self._tables.setdefault(table, {"folders": [], "rows": {}})
        metadata.update(schema=df.schema.jsonValue(), partition_by=partition_by)
        if row_count := observation.get["rows"]:
            metadata["folders"] += folders
            metadata["rows"][write_name] = row_count
            self._state["rows_written"] += row_count
        return write_dir.read_parquet(df.schema).select(*df.columns)

    def accumulate(
        self,
        table: str,
        df: DataFrame,
        *partition_by: str,
        combine: Transform | None = None,
    ) -> DataFrame:
        """Run size-tiered compaction on any tier with enough writes, then append ``df``.

        ``combine`` merges partial aggregates during compaction. Tiering keeps both the rewrites per
        row and the number of uncompacted writes logarithmic.
        """
        size_tiers = defaultdict(set)
        for name, row_count in self._tables.get(table, {}).get("rows", {}).items():
            if row_count < COMPACTION_ROW_LIMIT:
                size_tiers[int(math.log(row_count, FOLD_WRITES))].add(name)
        for writes in (
            names for names in size_tiers.values() if len(names) >= FOLD_WRITES
        ):
            to_compact = [
                name
                for name in self.store.folders(table)
                if name.partition("/")[0] in writes
            ]
            self.rewrite(table, to_compact, combine)
        return self.append(table, df, *partition_by)

    def replace(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        self._tables.pop(table, None)
        return self.append(table, df, *partition_by)

    def rewrite(
        self, table: str, folders: Collection[str], transform: Transform | None = None
    ) -> None:
        """Compact the given committed folders into a few large files, applying ``transform`` if set."""
        df = self.store.read_folders(table, folders)
        partition_by = self._tables[table]["partition_by"]
        self.drop(table, folders)
        self.append(
            table,
            (transform(df) if transform else df).hint("rebalance", *partition_by),
            *partition_by,
        )

    def drop(self, table: str, folders: Collection[str]) -> None:
        """Remove the given folders from a table's metadata."""
        metadata = self._tables[table]
        dropped = set(folders)
        metadata["folders"] = [
            name for name in metadata["folders"] if name not in dropped
        ]
        live_writes = {name.partition("/")[0] for name in metadata["folders"]}
        metadata["rows"] = {
            name: count
            for name, count in metadata["rows"].items()
            if name in live_writes
        }

    def new_folders(self, table: str) -> list[str]:
        """List the folders that this transaction has added to a table."""
        prefix = f"write={self.store.version + 1}-"
        return [
            name for name in self._tables[table]["folders"] if name.startswith(prefix)
        ]

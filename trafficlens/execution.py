"""Helpers that keep query plans efficient and resilient to executor loss."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import AtomicType, BinaryType, NumericType, StringType

from trafficlens.filesystem import Location, escape_glob
from trafficlens.functions.text import column_named

BROADCAST_LIMIT_SETTING = "spark.trafficlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Maximum open files per task in a partitioned write. Each file buffers at most one row group.
OPEN_FILES_PER_TASK = 32
ROW_GROUP_BYTES = 16 * 1024 * 1024

_current_scratch_scope: ContextVar[Location | None] = ContextVar(
    "scratch_scope", default=None
)

# Number of active contexts using each temporary setting, keyed by (session, config key).
_setting_ref_counts: Counter = Counter()
_settings_lock = threading.Lock()


@contextmanager
def scratch_scope(parent: Location, label: str) -> Iterator[Location]:
    """Store this context's scratch tables in a new subfolder that is deleted on exit."""
    with parent.temporary_folder(label) as folder:
        token = _current_scratch_scope.set(folder)
        try:
            yield folder
        finally:
            _current_scratch_scope.reset(token)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch folder accessible to all executors.

    It is deleted when the enclosing :func:`scratch_scope` or, without one, the application exits.
    """
    if scope := _current_scratch_scope.get():
        return f"{scope}/{label}-{uuid.uuid4().hex}"
    return get_shared_folder(spark).application_folder(label).path


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder of ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trafficlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back to avoid recomputation.

    The Parquet table survives executor loss, supports column pruning, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute named aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **totals)
    return materialize(rows), observation.get


def observe_metrics(
    rows: DataFrame, /, **totals: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that become available once the DataFrame is written."""
    observation = Observation()
    metrics = [expr.alias(name) for name, expr in totals.items()]
    return rows.observe(observation, *metrics), observation


def prepare_lookup_table(
    rows: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Prepare the lookup side of a many-to-one join whose other side is large or skewed.

    The table's size is estimated while ``materialize_fn`` writes it, and it is broadcast only if it
    fits the broadcast limit. Otherwise a sort-merge join with a plain shuffle on both sides is used,
    the plan shape in which adaptive query execution splits skewed partitions across tasks.
    """
    limit = _get_broadcast_limit(rows.sparkSession)
    rows, observation = observe_metrics(rows, size=F.sum(_estimate_row_bytes(rows)))
    table = materialize_fn(rows)
    return (
        broadcast(table)
        if (observation.get["size"] or 0) <= limit
        else table.hint("merge")
    )


def evaluate_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter, but not through a
    generator. Exploding a single-element array acts as that barrier without changing the rows.
    """
    return rows.withColumn(name, explode(array(expr)))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def repartition_small_scan(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition a scan ahead of expensive work if its splits would use at most half the cores.

    A large table has enough splits and is never shuffled here.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *by)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave executors idle.

    Returns their results in order. If a step fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap across threads; a setting is unset when the last context using it exits.
    """
    session = spark._jsparkSession
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        managed_keys = [
            key
            for key in settings
            if key in unset_keys or _setting_ref_counts[session, key]
        ]
        _setting_ref_counts.update((session, key) for key in managed_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[session, key] -= 1
                if not _setting_ref_counts[session, key]:
                    del _setting_ref_counts[session, key]
                    spark.conf.unset(key)


def min_shuffle_partitions(spark: SparkSession, min_partitions: int):
    """Return a context where shuffles start with at least ``min_partitions``, before AQE coalescing."""
    below_minimum = int(spark.conf.get("spark.sql.shuffle.partitions")) < min_partitions
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": min_partitions
    }
    return session_settings(spark, settings if below_minimum else {})


@contextmanager
def partitioned_writer(
    rows: DataFrame, *partition_by: str
) -> Iterator[DataFrameWriter]:
    """Yield a writer, for use inside the context, that writes rows directly to their partition files.

    By default each task first sorts its rows by partition, buffering many times its input size.
    Here a task sorts only the rows that remain after it reaches ``OPEN_FILES_PER_TASK`` partitions.
    Do not use this when row order matters.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK}
    if partition_by:
        with session_settings(rows.sparkSession, settings):
            yield rows.write.partitionBy(*partition_by).option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
    else:
        yield rows.write


def _get_broadcast_limit(spark: SparkSession) -> int:
    """Return the configured limit in bytes, or the default capped at 1/12 of the driver heap."""
    configured_limit = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    if configured_limit is not None:
        return int(configured_limit)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_LIMIT, max_heap_bytes // 12)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in a broadcast hash table, erring on the high side."""
    size = lit(16 * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        column = column_named(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(column), lit(0))
        elif isinstance(getattr(field.dataType, "elementType", None), NumericType):
            size += 16 + 9 * coalesce(array_size(column), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += 8 * coalesce(octet_length(to_json(column)), lit(0))
    return size

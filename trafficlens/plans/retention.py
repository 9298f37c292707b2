"""Retention for the request store: replace expired requests with summaries per date and IP.

The archive is a separate store. Its rows retain their source log and load, so reloading a log
supersedes its archived counts as well as its stored requests. Each (date, load) pair is archived
as a unit and recorded in the ``moved`` table. The archive is committed first, and that table
prevents double counting until the requests are deleted.
"""

from collections import defaultdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct

from trafficlens.execution import observe_metrics
from trafficlens.operators.traffic import (
    SUMMARY_COLUMNS,
    count_traffic,
    merge_traffic,
    with_rates,
)
from trafficlens.plans.request_store import (
    LINES,
    parse_partition_date,
    of_current_loads,
)
from trafficlens.sinks.store import TableStore

SUMMARIES_TABLE = "summaries"
ARCHIVED_LOADS_TABLE = "moved"

SMALL_FOLDER_BYTES = 128 * 1024 * 1024

_ARCHIVE_KEYS = ["request_date", "load"]


class IncompleteArchiveError(RuntimeError):
    """Raised when the archived counts do not match the expired requests. No requests are deleted."""


def apply_retention(
    spark: SparkSession,
    store_folder: str,
    archive_folder: str,
    run_date: date,
    days_kept: int,
) -> None:
    """Archive and delete requests more than ``days_kept`` days before ``run_date``; compact the rest.

    Dates with at most one small folder are not compacted. Unused files written by this run are
    deleted immediately; those from earlier runs are listed by ``TableStore.unused_folders``.
    """
    store = TableStore(spark, store_folder)
    cutoff_date = run_date - timedelta(days_kept)
    folders_by_date = defaultdict(list)
    for folder in store.folders(LINES):
        folders_by_date[parse_partition_date(folder)].append(folder)
    folders_by_date.pop(None, None)
    expired_folders = [
        folder
        for day in folders_by_date
        if day < cutoff_date
        for folder in folders_by_date[day]
    ]
    retained = [folders_by_date[day] for day in folders_by_date if day >= cutoff_date]
    folders_to_compact = [
        folder
        for folders in retained
        for folder in _select_folders_to_compact(store, folders)
    ]

    if expired_folders:
        requests = of_current_loads(store, store.read_folders(LINES, expired_folders))
        _archive(requests, TableStore(spark, archive_folder))
    if expired_folders or folders_to_compact:
        with store.change() as txn:
            txn.drop(LINES, expired_folders)
            if folders_to_compact:
                txn.rewrite(LINES, folders_to_compact, partial(of_current_loads, store))
    store.free_own_folders(grace_seconds=0)


def read_daily_traffic(
    spark: SparkSession, store_folder: str, archive_folder: str
) -> DataFrame:
    """Summarize archived and retained traffic by date and IP; ``kept_requests`` counts retained requests."""
    store = TableStore(spark, store_folder)
    archive = TableStore(spark, archive_folder)
    requests = store.read(LINES).where(isnotnull("request_date"))
    retained = _summarize(_exclude_archived(requests, archive))
    archived = archive.read(SUMMARIES_TABLE, like=retained).withColumn("kept", lit(0))
    combined = of_current_loads(
        store, retained.withColumn("kept", col("hits")).unionByName(archived)
    )
    latest_owner = F.max(struct("load", "asn", "org")).alias("owner")
    daily_totals = merge_traffic(
        combined,
        ["request_date", "ip"],
        latest_owner,
        F.sum("kept").alias("kept_requests"),
    )
    columns = (
        "request_date",
        "ip",
        "owner.asn",
        "owner.org",
        *SUMMARY_COLUMNS,
        "kept_requests",
    )
    return with_rates(daily_totals).select(*columns)


def _archive(expired_requests: DataFrame, archive: TableStore) -> None:
    pending = _exclude_archived(expired_requests, archive)
    with archive.change() as txn:
        summaries = txn.accumulate(SUMMARIES_TABLE, _summarize(pending), "request_date")
        hit_deltas = pending.select(*_ARCHIVE_KEYS, lit(-1).alias("hits")).unionByName(
            summaries.select(*_ARCHIVE_KEYS, "hits")
        )
        count_diffs = hit_deltas.groupBy(*_ARCHIVE_KEYS).agg(
            F.sum("hits").alias("surplus")
        )
        count_diffs, metrics = observe_metrics(
            count_diffs, uneven=count_if(col("surplus") != 0)
        )
        txn.accumulate(ARCHIVED_LOADS_TABLE, count_diffs.select(*_ARCHIVE_KEYS))
        if metrics.get["uneven"]:
            raise IncompleteArchiveError(
                f"{metrics.get['uneven']} dates of some load do not add up"
            )


def _summarize(requests: DataFrame) -> DataFrame:
    return count_traffic(requests, [*_ARCHIVE_KEYS, "log_file", "ip", "asn", "org"])


def _exclude_archived(requests: DataFrame, archive: TableStore) -> DataFrame:
    return (
        requests.join(archive.read(ARCHIVED_LOADS_TABLE), _ARCHIVE_KEYS, "left_anti")
        if ARCHIVED_LOADS_TABLE in archive
        else requests
    )


def _select_folders_to_compact(store: TableStore, folders: list[str]) -> list[str]:
    """Return the small folders of one date partition, provided there are at least two to compact."""
    small_folders = [
        name
        for name in folders
        if (store.root / f"{LINES}/{name}").size() < SMALL_FOLDER_BYTES
    ]
    return small_folders if len(small_folders) > 1 else []

"""Store a per-week, per-IP rollup that is updated incrementally from daily summaries.

The table holds mergeable partial aggregates. Ratios, rate and flags are derived at read time, so
they always reflect all merged data and changing thresholds requires no rebuild.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trafficlens.execution import prepare_lookup_table
from trafficlens.functions.filenames import whole_file_path
from trafficlens.functions.times import iso_week
from trafficlens.operators.rollup import (
    RollupRules,
    clean_daily_rows,
    finalize_rollup,
    merge_totals,
    rollup_totals,
)
from trafficlens.operators.summary_files import accepted_cells, refused_files
from trafficlens.sinks.store import TableStore
from trafficlens.sources.files import FileSet
from trafficlens.sources.naming import Naming
from trafficlens.sources.summaries import read_summary_records

TOTALS_TABLE = "totals"
FILES_TABLE = "files"
REJECTED_TABLE = "refused"


def merge_summaries(raw_summaries: DataFrame, folder: str) -> None:
    """Merge a batch of complete summary files, skipping any ``file_path`` already processed.

    Batches can arrive in any order. Each appends its own totals without rewriting existing ones.
    Undated files are grouped under a null week.
    """
    store = TableStore(raw_summaries.sparkSession, folder)
    batch_files = raw_summaries.select("file_path").distinct()
    with store.change() as txn:
        unprocessed_files = batch_files.join(
            store.read(FILES_TABLE, like=batch_files), "file_path", "left_anti"
        )
        new_files = prepare_lookup_table(
            unprocessed_files, partial(txn.accumulate, FILES_TABLE)
        )
        if TOTALS_TABLE in store and new_files.isEmpty():
            return
        daily_rows = clean_daily_rows(
            raw_summaries.join(new_files, "file_path", "left_semi")
        )
        totals = rollup_totals(
            daily_rows.withColumn("week", iso_week(col("file_date"))), ["week"]
        )
        txn.accumulate(
            TOTALS_TABLE, totals, "week", combine=partial(merge_totals, by=["week"])
        )


def merge_files(files: FileSet, folder: str, root: str | None = None) -> None:
    """Merge summary files from disk, reading only those that have not been merged before.

    Files are identified by the name that :class:`Naming` assigns. The ``refused`` table lists the
    files in this batch that are missing a required column.
    """
    store = TableStore(files.base.spark, folder)
    naming = Naming.for_output(files.base, folder, root).remember()
    file_key = naming.name(col("file_path"))
    processed_files = store.read(FILES_TABLE, like=files.listing)
    records = read_summary_records(
        files.without(processed_files, naming.name(whole_file_path(col("file_path"))))
    )
    with store.change() as txn:
        txn.replace(
            REJECTED_TABLE,
            refused_files(records, "*").withColumn("file_path", file_key),
        )
    merge_summaries(
        accepted_cells(records, "*").withColumn("file_path", file_key), folder
    )


def read_rollup(
    spark: SparkSession, folder: str, rules: RollupRules = RollupRules()
) -> DataFrame:
    """Return the rollup by week and IP, with flags. Filtering on ``week`` enables partition pruning."""
    totals = merge_totals(TableStore(spark, folder).read(TOTALS_TABLE), ["week"])
    return finalize_rollup(totals, ["week"], rules)

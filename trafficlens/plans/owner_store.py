"""Store the network owner of each client IP and refresh it from new releases of the owner file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trafficlens.operators.owners import (
    DOMESTIC_KEYWORDS,
    asn_ranges,
    build_owner_lookup,
    with_owner,
)
from trafficlens.operators.traffic import count_hits
from trafficlens.sinks.store import TableStore

OWNERS_TABLE = "owners"
CHANGES_TABLE = "changes"


def store_owners(
    requests: DataFrame,
    owner_blocks: DataFrame,
    folder: str,
    keywords: Sequence[str] = DOMESTIC_KEYWORDS,
) -> None:
    """Store each client IP with its request count and its owner in the given release."""
    owners = with_owner(
        count_hits(requests, "ip"),
        _build_validated_owner_lookup(owner_blocks, keywords),
    )
    with TableStore(requests.sparkSession, folder).change() as txn:
        txn.replace(OWNERS_TABLE, owners)


def apply_release(
    owner_blocks: DataFrame, folder: str, keywords: Sequence[str] = DOMESTIC_KEYWORDS
) -> DataFrame:
    """Update the stored owners without reading any logs; return the IPs whose owner changed.

    Renamed, added and removed owners all count as changes. Changes are also appended to the store's
    ``changes`` table. If there are none, the stored owners are not rewritten.
    """
    store = TableStore(owner_blocks.sparkSession, folder)
    previous_owners = store.read(OWNERS_TABLE).withColumnsRenamed(
        {"asn": "old_asn", "org": "old_org", "is_domestic": "was_domestic"}
    )
    is_unchanged = col("asn").eqNullSafe(col("old_asn")) & col("org").eqNullSafe(
        col("old_org")
    )
    comparison = with_owner(
        previous_owners, _build_validated_owner_lookup(owner_blocks, keywords)
    )
    changed_owners = comparison.where(~is_unchanged).select(
        "ip",
        "old_asn",
        "old_org",
        col("asn").alias("new_asn"),
        col("org").alias("new_org"),
        "was_domestic",
        "is_domestic",
        "hits",
    )
    with store.change() as txn:
        changes = txn.append(
            CHANGES_TABLE, changed_owners.withColumn("version", lit(store.version + 1))
        )
        if not changes.isEmpty():
            txn.replace(
                OWNERS_TABLE, comparison.drop("old_asn", "old_org", "was_domestic")
            )
    return changes.drop("version")


def read_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored IP with its current owner."""
    return TableStore(spark, folder).read(OWNERS_TABLE)


def _build_validated_owner_lookup(
    owner_blocks: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    if asn_ranges(owner_blocks).isEmpty():
        raise ValueError(
            "the release has no valid IPv4 block and would erase every owner"
        )
    return build_owner_lookup(owner_blocks, keywords)

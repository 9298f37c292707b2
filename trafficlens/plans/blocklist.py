"""Export flagged foreign IP addresses as CIDR blocks for a firewall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from trafficlens.execution import materialize
from trafficlens.functions.addresses import is_ipv4
from trafficlens.operators.flag_review import calendar_week_flags
from trafficlens.operators.flags import is_flagged
from trafficlens.operators.owners import exclude_domestic, with_owner
from trafficlens.operators.prefixes import collapse_to_cidr_blocks
from trafficlens.operators.reputation import JOIN_KEY, whitelisted_keys
from trafficlens.operators.rollup import RollupRules
from trafficlens.sinks.reports import draft

BLOCKLIST = "blocklist"


def export_blocklist(
    requests: DataFrame,
    owners: DataFrame,
    reputation: DataFrame,
    output_folder: str,
    rules: RollupRules = RollupRules(),
) -> DataFrame:
    """Write CIDR blocks to ``<output_folder>/blocklist`` and return them.

    Blocks are written one per line, sorted by address. They cover exactly the foreign IPv4 addresses
    that were flagged in at least one calendar week and are not whitelisted in the abuse list. A
    rerun overwrites the blocklist.
    """
    flagged_ips = (
        calendar_week_flags(requests.where(is_ipv4(col("ip"))), rules)
        .groupBy("ip")
        .agg(
            F.sum("hits_week").alias("hits"),
            bool_or(is_flagged()).alias("ever_flagged"),
        )
        .where("ever_flagged")
    )
    blocked_ips = exclude_domestic(with_owner(flagged_ips, owners)).join(
        whitelisted_keys(reputation), col("ip") == col(JOIN_KEY), "left_anti"
    )
    cidr_blocks = materialize(collapse_to_cidr_blocks(blocked_ips))
    with draft(requests.sparkSession, output_folder) as staging:
        staging.write_lines(
            BLOCKLIST, cidr_blocks.orderBy("range_start").select("cidr")
        )
        staging.publish(BLOCKLIST)
    return cidr_blocks

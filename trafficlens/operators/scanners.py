"""Scanner analysis: probed paths, tool similarity and campaign detection.

An IP *probes* a path if it received a 404 for that path at least once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from trafficlens.execution import (
    prepare_lookup_table,
    materialize,
    repartition_small_scan,
)
from trafficlens.functions.requests import has_status_class, request_path
from trafficlens.operators.flags import Thresholds
from trafficlens.operators.graph import (
    symmetrize_edges,
    connected_components,
    propagate_scores,
)
from trafficlens.operators.parsing import LogFormat, parse_requests
from trafficlens.operators.reputation import with_list_score
from trafficlens.operators.set_overlap import jaccard_pairs
from trafficlens.operators.traffic import count_traffic, merge_traffic, with_rates


def find_probes(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Return distinct ``ip`` and probed ``path`` pairs, parsing only lines that contain "404"."""
    requests = parse_requests(lines.where(col("line_text").contains("404")), log_format)
    return requests.where(col("status") == 404).select("ip", request_path()).distinct()


def scanner_targets(
    requests: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count scanner hits, scanner successes and other hits per path that likely scanners requested."""
    success_count = count_if(has_status_class(2)).alias("cnt_2xx")
    ip_path_counts = materialize(
        count_traffic(requests, ["ip", request_path()], success_count)
    )
    scanners = (
        with_rates(merge_traffic(ip_path_counts, ["ip"]))
        .where(col("pct_4xx") >= thresholds.pct_4xx)
        .select("ip", lit(True).alias("is_scanner"))
    )

    def when_scanner(col_name: str) -> Column:
        return when(col("is_scanner"), col(col_name))

    return (
        ip_path_counts.join(prepare_lookup_table(scanners), "ip", "left")
        .groupBy("path")
        .agg(
            count("is_scanner").alias("scanner_ips"),
            F.sum(when_scanner("hits")).alias("scanner_hits"),
            F.sum(when_scanner("cnt_2xx")).alias("scanner_2xx"),
            F.min(when_scanner("first_seen")).alias("first_probe"),
            F.max(when_scanner("last_seen")).alias("last_probe"),
            (F.sum("hits") - F.sum(when_scanner("hits"))).alias("other_hits"),
        )
        .where(col("scanner_ips") > 0)
    )


def find_similar_scanners(
    probes: DataFrame, threshold: float = 0.5, min_paths: int = 8
) -> DataFrame:
    """Return all IP pairs whose probed paths have a Jaccard similarity of at least ``threshold``."""
    shared = col("shared")
    pairs = jaccard_pairs(
        probes.select("ip", "path").toDF("set", "item"), threshold, min_paths
    )
    return pairs.select(
        col("set_a").alias("ip_a"),
        col("set_b").alias("ip_b"),
        shared.alias("shared_paths"),
        (shared / (col("size_a") + col("size_b") - shared)).alias("similarity"),
    )


def find_scanner_campaigns(
    probes: DataFrame, max_ips_per_path: int = 10, min_shared: int = 3
) -> DataFrame:
    """Group IPs into campaigns: connected components of the graph of shared rare probes.

    A path is rare if at most ``max_ips_per_path`` IPs probe it, which also bounds the number of
    pairs it generates. Two IPs have an edge if they share at least ``min_shared`` rare paths. Each
    campaign is identified by its lowest IP.
    """
    probes = materialize(probes)
    rare_paths = (
        probes.groupBy("path")
        .count()
        .where(col("count").between(2, max_ips_per_path))
        .select("path")
    )
    subsequent_ips = F.slice("ips", col("place") + 2, lit(max_ips_per_path))
    edges = materialize(
        probes.join(prepare_lookup_table(rare_paths), "path", "left_semi")
        .groupBy("path")
        .agg(sort_array(collect_list("ip")).alias("ips"))
        .select("ips", posexplode("ips").alias("place", "a"))
        .select("a", explode(subsequent_ips).alias("b"))
        .groupBy("a", "b")
        .count()
        .where(col("count") >= min_shared)
        .drop("count")
    )
    degrees = symmetrize_edges(edges).groupBy("node").agg(count("*").alias("links"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    campaigns = members.groupBy("component").agg(
        F.min("node").alias("campaign"), count("*").alias("members")
    )
    return members.join(prepare_lookup_table(campaigns), "component").select(
        col("node").alias("ip"), "campaign", "members", "links"
    )


def propagate_abuse_risk(
    probes: DataFrame, list_entries: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score each probing IP from 0 to 1 by propagating risk from listed IPs through shared paths.

    Half of an IP's risk comes from its own list score and the other half from the mean risk of the
    paths it probes.
    """
    score = coalesce(col("list_score") / 100, lit(0.0))
    seed_score = least(greatest(score, lit(0.0)), lit(1.0))
    edges = with_list_score(probes, prepare_lookup_table(list_entries)).select(
        "ip", "path", seed_score
    )
    risk_scores = propagate_scores(
        edges.toDF("node", "hub", "seed"), iterations, retention=0.5
    )
    return risk_scores.toDF("ip", "paths", "seed", "risk")


def find_frequent_path_sets(
    probes: DataFrame, one_in: int = 100, min_ips: int = 3
) -> DataFrame:
    """Find path pairs and triples shared by at least ``min_ips`` and ``1 / one_in`` of probing IPs.

    Uses Apriori pruning: an itemset can be frequent only if its subsets are. Each IP's probes are
    first filtered to the frequent paths, of which there are at most ``one_in`` times the mean
    number of paths per IP. IPs with identical path lists are then aggregated together, and triples
    are generated only from frequent pairs.
    """
    probes = materialize(probes)
    ip_count = probes.select("ip").distinct().count()
    min_support = max(min_ips, math.ceil(ip_count / one_in))

    def count_frequent_sets(df: DataFrame, *path_cols: str) -> DataFrame:
        return (
            df.groupBy(*path_cols)
            .agg(F.sum("ips").alias("ips"))
            .where(col("ips") >= min_support)
        )

    frequent_paths = prepare_lookup_table(
        count_frequent_sets(probes.withColumn("ips", lit(1)), "path")
    )
    path_lists = (
        probes.join(frequent_paths, "path", "left_semi")
        .groupBy("ip")
        .agg(sort_array(collect_list("path")).alias("rest"))
    )
    prefixes = (
        _explode_next_path(path_lists, "path_1")
        .groupBy("path_1", "rest")
        .agg(count("*").alias("ips"))
    )
    candidate_pairs = _explode_next_path(
        repartition_small_scan(materialize(prefixes)), "path_2"
    )
    pairs = prepare_lookup_table(
        count_frequent_sets(candidate_pairs, "path_1", "path_2")
    )

    def prune_infrequent(df: DataFrame, *pair_cols: str) -> DataFrame:
        return df.join(pairs.drop("ips").toDF(*pair_cols), list(pair_cols), "left_semi")

    candidate_triples = prune_infrequent(
        candidate_pairs, "path_1", "path_2"
    ).withColumn("path_3", explode("rest"))
    candidate_triples = prune_infrequent(
        prune_infrequent(candidate_triples, "path_1", "path_3"), "path_2", "path_3"
    )
    triples = count_frequent_sets(candidate_triples, "path_1", "path_2", "path_3")
    itemsets = triples.unionByName(pairs, allowMissingColumns=True)
    return itemsets.withColumn("support", try_divide("ips", lit(ip_count)))


def _explode_next_path(path_lists: DataFrame, output_col: str) -> DataFrame:
    """Explode the sorted ``rest`` array into one row per path, leaving only later paths in ``rest``."""
    exploded = path_lists.select("*", posexplode("rest").alias("place", output_col))
    return exploded.withColumn(
        "rest", F.slice("rest", col("place") + 2, size("rest"))
    ).drop("place")

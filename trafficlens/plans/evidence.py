"""Export the raw log lines behind the weekly flags as evidence for abuse complaints to network owners.

The export is a single folder that is overwritten on each run::

    abuse_evidence/cases/                   flagged foreign IPs with their weekly metrics
    abuse_evidence/without_asn/             flagged foreign IPs with no ASN to report them to
    abuse_evidence/evidence/week=<week>/    raw log lines, sorted by ASN, IP and timestamp
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from trafficlens.execution import prepare_lookup_table, materialize, run_concurrently
from trafficlens.functions.requests import has_status_class, request_date
from trafficlens.functions.times import iso_week
from trafficlens.operators.flag_review import calendar_week_flags
from trafficlens.operators.flags import (
    HIGH_RPM,
    SCANNER_LIKE,
    SERVER_ERROR_FOCUS,
    has_flag,
    is_flagged,
)
from trafficlens.operators.owners import exclude_domestic, with_owner
from trafficlens.operators.parsing import LogFormat, classify_lines
from trafficlens.operators.rollup import RollupRules
from trafficlens.sinks.reports import draft

EXPORT = "abuse_evidence"

EVIDENCE_COLUMNS = (
    "line_id week asn org ip flags hits_week log_file datetime status line_text".split()
)


@dataclass(frozen=True)
class EvidenceExport:
    """The three tables published by the evidence export."""

    cases: DataFrame
    without_asn: DataFrame
    evidence: DataFrame


def export_evidence(
    lines: DataFrame,
    owners: DataFrame,
    output_folder: str,
    rules: RollupRules = RollupRules(),
    log_format: LogFormat = LogFormat(),
) -> EvidenceExport:
    """Write the abuse cases for each calendar week and every line that supports one of their flags.

    Any request supports ``HIGH_RPM``, a 4xx supports ``SCANNER_LIKE`` and a 5xx supports
    ``SERVER_ERROR_FOCUS``. The logs are scanned twice: once to compute the flags and once to extract
    the evidence. Only the evidence is sorted, and range partitioning spreads the lines of a
    high-volume IP evenly across many tasks.
    """
    requests = classify_lines(lines, log_format).where(isnotnull("datetime"))
    weekly_flags = calendar_week_flags(requests, rules).where(is_flagged())
    flagged = prepare_lookup_table(exclude_domestic(with_owner(weekly_flags, owners)))
    case_keys = ["week", "ip"]
    cases = flagged.where(isnotnull("asn"))

    def case_has_flag(flag: str) -> Column:
        return has_flag(col("flags"), lit(flag))

    is_evidence = (
        case_has_flag(HIGH_RPM)
        | (case_has_flag(SCANNER_LIKE) & has_status_class(4))
        | (case_has_flag(SERVER_ERROR_FOCUS) & has_status_class(5))
    )
    case_requests = requests.withColumn("week", iso_week(request_date())).join(
        cases, case_keys
    )
    evidence = materialize(case_requests.where(is_evidence).select(*EVIDENCE_COLUMNS))
    evidence_counts = evidence.groupBy(*case_keys).agg(
        count("*").alias("evidence_lines")
    )
    cases = cases.join(evidence_counts, case_keys, "left").fillna({"evidence_lines": 0})
    sorted_evidence = evidence.orderBy("week", "asn", "ip", "datetime", "line_id")

    with draft(lines.sparkSession, output_folder) as staging:
        run_concurrently(
            lines.sparkSession,
            lambda: staging.write_parquet(f"{EXPORT}/cases", cases),
            lambda: staging.write_parquet(
                f"{EXPORT}/without_asn", flagged.where(isnull("asn"))
            ),
            lambda: staging.write_parquet(
                f"{EXPORT}/evidence", sorted_evidence, "week"
            ),
        )
        folder = staging.publish(EXPORT)
    return EvidenceExport(
        (folder / "cases").read_parquet(cases.schema),
        (folder / "without_asn").read_parquet(flagged.schema),
        (folder / "evidence").read_parquet(evidence.schema).select(*EVIDENCE_COLUMNS),
    )

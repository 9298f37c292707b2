"""The three behaviour flags and their thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, find_in_set, lit, when

HIGH_RPM = "HIGH_RPM"
SCANNER_LIKE = "SCANNER_LIKE"
SERVER_ERROR_FOCUS = "SERVER_ERROR_FOCUS"
FLAGS = (HIGH_RPM, SCANNER_LIKE, SERVER_ERROR_FOCUS)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds for raising flags, compared against rounded metrics."""

    rpm: float = 60
    pct_4xx: float = 70
    pct_5xx: float = 10
    cnt_5xx: int = 50


def behaviour_flags(thresholds: Thresholds = Thresholds(), suffix: str = "") -> Column:
    """Return the raised flags as a comma-separated string, which is empty if there are none.

    Metric columns are named after the threshold fields plus ``suffix``. Null metrics raise no flag.
    """

    def meets_threshold(metric: str) -> Column:
        return col(metric + suffix) >= getattr(thresholds, metric)

    return concat_ws(
        ",",
        when(meets_threshold("rpm"), HIGH_RPM),
        when(meets_threshold("pct_4xx"), SCANNER_LIKE),
        when(
            meets_threshold("pct_5xx") | meets_threshold("cnt_5xx"), SERVER_ERROR_FOCUS
        ),
    )


def is_flagged() -> Column:
    """Return whether the ``flags`` column contains any flag."""
    return col("flags") != ""


def has_flag(flags: Column, flag: Column) -> Column:
    """Return whether the comma-separated ``flags`` contain ``flag``, or false if they are null."""
    return coalesce(find_in_set(flag, flags) > 0, lit(False))

"""Reconcile an abuse list with a per-IP table.

Both inputs are read as strings and only require an IP column; all other columns pass through.
Known columns are recognized in camel case or snake case, so ``ipAddress`` matches ``ip_address``.
Rows are never filtered by score, and null or empty addresses never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, isnotnull, lit, lower, when

from trafficlens.execution import prepare_lookup_table
from trafficlens.functions.addresses import address_join_key
from trafficlens.functions.filenames import export_date
from trafficlens.functions.text import column_named, strip, to_number

JOIN_KEY = "key_ip"
LIST_IP_COLUMN = "ip_address"
TABLE_IP_COLUMN = "ip"
SCORE_COLUMN = "abuse_confidence_score"

# Addresses scoring at or above this threshold are treated as confirmed abusive.
ABUSE_SCORE_THRESHOLD = 50

_LIST_BOOLEAN_COLUMNS = ("is_public", "is_whitelisted", "is_tor")
_LIST_NUMERIC_COLUMNS = (
    SCORE_COLUMN,
    "ip_version",
    "total_reports",
    "num_distinct_users",
)
_TABLE_NUMERIC_COLUMNS = ("hits", "pct_4xx", "pct_5xx", "dur_min", "rpm")


def clean_reputation(reputation: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim columns not in ``keep``, parse known numeric and boolean columns, and add the join key."""
    parsers = dict.fromkeys(_LIST_NUMERIC_COLUMNS, to_number) | dict.fromkeys(
        _LIST_BOOLEAN_COLUMNS, _parse_boolean_as_double
    )
    return _clean_table(reputation, "the abuse list", LIST_IP_COLUMN, parsers, keep)


def clean_exports(updates: DataFrame) -> DataFrame:
    """Clean rows from later exports and derive ``export_date`` from ``export_file`` where possible."""
    dated_updates = updates.withColumn("export_date", export_date(col("export_file")))
    return clean_reputation(dated_updates, keep=("export_file", "export_date"))


def clean_ip_table(ip_table: DataFrame) -> DataFrame:
    """Trim all columns, parse known numeric columns, and add the join key."""
    parsers = dict.fromkeys(_TABLE_NUMERIC_COLUMNS, to_number)
    return _clean_table(ip_table, "the per-address table", TABLE_IP_COLUMN, parsers)


def has_join_key() -> Column:
    """Check whether the join key is non-null and non-empty."""
    return col(JOIN_KEY) != ""


def matched_rows(abuse_list: DataFrame, ip_table: DataFrame) -> DataFrame:
    """Inner-join the cleaned inputs on the join key. Duplicate addresses fan out.

    Column names present on both sides get the suffixes ``_abuse`` and ``_all``. The fan-out of a
    hot key is spread across all tasks of ``ip_table`` if the list can be broadcast, and across
    skew-join splits otherwise.
    """
    shared_columns = {name.lower() for name in abuse_list.columns} & {
        name.lower() for name in ip_table.columns
    }
    shared_columns.discard(JOIN_KEY)

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        names = [
            name + suffix if name.lower() in shared_columns else name
            for name in df.columns
        ]
        return df.toDF(*names).where(has_join_key())

    return (
        prepare_lookup_table(prepare_side(abuse_list, "_abuse"))
        .join(prepare_side(ip_table, "_all"), JOIN_KEY)
        .drop(JOIN_KEY)
    )


def drop_observed_address(matched: DataFrame) -> DataFrame:
    """Drop the per-IP table's address column, since reports already include the abuse list's."""
    ip_col = find_column(matched, TABLE_IP_COLUMN) or find_column(
        matched, f"{TABLE_IP_COLUMN}_all"
    )
    return matched.drop(ip_col)


def sort_matched(matched: DataFrame) -> DataFrame:
    """Sort by score and hits descending, then by address ascending, skipping missing columns."""
    sort_specs = (
        (SCORE_COLUMN, "_abuse", desc_nulls_last),
        ("hits", "_all", desc_nulls_last),
        (LIST_IP_COLUMN, "_abuse", asc),
    )
    sort_cols = []
    for canonical_name, suffix, direction in sort_specs:
        if name := find_column(matched, canonical_name) or find_column(
            matched, canonical_name + suffix
        ):
            sort_cols.append(direction(column_named(name)))
    return matched.orderBy(*sort_cols)


def unmatched_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the cleaned rows whose join key is not in ``other_df``, preserving duplicates."""
    keys = prepare_lookup_table(
        other_df.select(JOIN_KEY).where(has_join_key()).distinct()
    )
    return df.join(keys, JOIN_KEY, "left_anti").select(*map(column_named, df.columns))


def list_entries(reputation: DataFrame) -> DataFrame:
    """Deduplicate a raw abuse list by join key, keeping the maximum numeric score as ``list_score``."""
    abuse_list = clean_reputation(reputation).where(has_join_key())
    return abuse_list.groupBy(JOIN_KEY).agg(
        F.max(optional_numeric_column(abuse_list, SCORE_COLUMN)).alias("list_score")
    )


def with_list_score(clients: DataFrame, abuse_entries: DataFrame) -> DataFrame:
    """Add ``list_score`` and ``is_listed`` from :func:`list_entries` without changing the row count."""
    return clients.join(
        abuse_entries, address_join_key(col("ip")) == col(JOIN_KEY), "left"
    ).select(*clients.columns, "list_score", isnotnull(JOIN_KEY).alias("is_listed"))


def whitelisted_keys(reputation: DataFrame) -> DataFrame:
    """Return the distinct join keys marked as whitelisted by any row of a raw abuse list."""
    abuse_list = clean_reputation(reputation)
    return (
        abuse_list.where(optional_numeric_column(abuse_list, "is_whitelisted") == 1)
        .select(JOIN_KEY)
        .distinct()
    )


def optional_numeric_column(cleaned: DataFrame, canonical_name: str) -> Column:
    """Return a numeric column aliased to its snake-case name, or a null column if it is missing."""
    name = find_column(cleaned, canonical_name)
    return (column_named(name) if name else lit(None).cast("double")).alias(
        canonical_name
    )


def find_column(df: DataFrame, canonical_name: str) -> str | None:
    """Resolve a column name, ignoring case and underscores. Return None if it is missing."""
    return next(
        (
            name
            for name in df.columns
            if _normalize_column_name(name) == _normalize_column_name(canonical_name)
        ),
        None,
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _clean_table(
    df: DataFrame, label: str, ip_col: str, parsers: dict, keep: Sequence[str] = ()
) -> DataFrame:
    resolved_ip_col = find_column(df, ip_col)
    if resolved_ip_col is None:
        raise ValueError(f"{label} has no {ip_col} column; it has {df.columns}")
    parsers = {_normalize_column_name(name): parser for name, parser in parsers.items()}

    def clean_column(name: str) -> Column:
        column = column_named(name)
        parser = parsers.get(_normalize_column_name(name), strip)
        return column if name in keep else parser(column.cast("string")).alias(name)

    join_key = address_join_key(column_named(resolved_ip_col).cast("string")).alias(
        JOIN_KEY
    )
    return df.select(
        *(clean_column(name) for name in df.columns if name.lower() != JOIN_KEY),
        join_key,
    )


def _parse_boolean_as_double(text: Column) -> Column:
    normalized = lower(strip(text))
    return (
        when(normalized == "true", 1.0)
        .when(normalized == "false", 0.0)
        .otherwise(to_number(text))
    )

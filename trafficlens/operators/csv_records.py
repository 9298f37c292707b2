"""CSV record parsing, with the same rules for whole-file and line-by-line input.

Each output row has a ``file_path``, the file's ``header`` names and the ``cells`` of one data record.
Rows with null ``cells`` are placeholders that keep files without data in the output. An unquoted LF,
CRLF or lone CR terminates a record, and blank records are skipped.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode_outer,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from trafficlens.execution import (
    evaluate_once,
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
)
from trafficlens.functions.csv_text import (
    csv_cells,
    csv_header,
    csv_records,
    ends_inside_quotes,
)
from trafficlens.functions.text import drop_byte_order_mark, is_blank

_SPLIT_KEY_COLUMNS = ["file_path", "split_start"]


def split_records(files: DataFrame) -> DataFrame:
    """Parse CSV records from rows containing a ``file_path`` and the complete ``file_text``."""
    text = col("file_text")
    files = files.withColumn("file_text", drop_byte_order_mark(text))
    return _parse_records(
        evaluate_once(files, "header", csv_cells(csv_header(text))), text, lit(True)
    )


def records_from_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse CSV records from input splits that were broken into lines at every LF, even quoted ones.

    ``lines`` must come directly from a scan, with ``file_path``, ``split_start`` and ``line_text``.
    They are shuffled only if there is a multiline field, and then by split rather than by file.
    ``files`` lists every ``file_path``, including blank files.
    """
    text = col("line_text")
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    lines, metrics = materialize_with_metrics(
        indexed_lines, spanning=bool_or(ends_inside_quotes(text))
    )
    non_blank_lines = (
        _rejoin_quoted_lines(lines) if metrics["spanning"] else lines
    ).where(~is_blank(text))

    header_positions = (
        non_blank_lines.groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(F.min("place").alias("place"))
        .groupBy("file_path")
        .agg(
            F.min("split_start").alias("split_start"),
            min_by("place", "split_start").alias("place"),
        )
    )
    header_positions = prepare_lookup_table(header_positions)
    headers = non_blank_lines.join(
        header_positions, [*_SPLIT_KEY_COLUMNS, "place"], "left_semi"
    ).select(
        "file_path",
        col("place").alias("header_place"),
        csv_cells(csv_header(text)).alias("header"),
    )
    # Keep headers on the left of the join so filters on path and header run once per file.
    lines_with_header = prepare_lookup_table(headers).join(non_blank_lines, "file_path")
    blank_files = files.join(header_positions, "file_path", "left_anti").withColumn(
        "file_text", lit("")
    )
    return _parse_records(
        lines_with_header, text, col("place") == col("header_place")
    ).union(split_records(blank_files))


def _parse_records(df: DataFrame, text: Column, has_header: Column) -> DataFrame:
    data_records = F.slice(
        csv_records(text), 1 + has_header.cast("int"), octet_length(text)
    )
    records = df.withColumn("record", explode_outer(data_records))
    return records.select(
        "file_path", "header", csv_cells(col("record")).alias("cells")
    )


def _rejoin_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines of multiline quoted fields so that each row ends outside quotes.

    A split's initial quote state is unknown, so its final state is computed for both cases. Composing
    these transitions across the preceding splits resolves the actual state. Only fragments at split
    boundaries, at most two per split, are then merged per file.
    """
    text = col("line_text")
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("place")
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    stays_in_quotes = ~text.contains('"') | ends_inside_quotes(concat(lit('"'), text))
    lines = lines.withColumns(
        {"if_outside": ends_inside_quotes(text), "if_inside": stays_in_quotes}
    )

    final_states = (
        max_by(name, "place").alias(name) for name in ("if_outside", "if_inside")
    )
    splits = (
        _propagate_quote_state(lines.drop("line_text"), split_window)
        .groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(*final_states)
    )
    starts_in_quotes = lag("if_outside", 1, False).over(file_window).alias("entered")
    initial_states = prepare_lookup_table(
        _propagate_quote_state(splits, file_window).select(
            *_SPLIT_KEY_COLUMNS, starts_in_quotes
        )
    )

    ends_in_quotes = when(col("entered"), col("if_inside")).otherwise(col("if_outside"))
    resolved_lines = (
        _propagate_quote_state(lines, split_window)
        .join(initial_states, _SPLIT_KEY_COLUMNS)
        .withColumn("ends_inside", ends_in_quotes)
        .withColumn(
            "begins_inside", coalesce(lag("ends_inside").over(split_window), "entered")
        )
    )
    fragments = materialize(_merge_quoted_fragments(resolved_lines, _SPLIT_KEY_COLUMNS))
    at_boundary = col("begins_inside") | col("ends_inside")
    return fragments.where(~at_boundary).unionByName(
        _merge_quoted_fragments(fragments.where(at_boundary), ["file_path"])
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively, for both initial states.

    A transition preserves, toggles or sets the state. The result therefore depends on the last
    transition that set it and the number of toggles since.
    """
    if_outside, if_inside, flipped = map(col, ("if_outside", "if_inside", "flipped"))
    transitions = transitions.withColumn(
        "flipped", count_if(if_outside & ~if_inside).over(window) % 2 == 1
    )
    base_state = F.last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(window)
    initial_states = {"if_outside": False, "if_inside": True}
    return transitions.withColumns(
        {
            name: coalesce(base_state, lit(initial_states[name])) != flipped
            for name in initial_states
        }
    )


def _merge_quoted_fragments(
    fragments: DataFrame, partition_columns: list[str]
) -> DataFrame:
    """Append each fragment that begins inside quotes to the preceding fragment."""
    window = Window.partitionBy(*partition_columns).orderBy("split_start", "place")
    fragment = struct(
        "split_start", "place", "begins_inside", "ends_inside", "line_text"
    )
    first = element_at("run", 1)
    last = element_at("run", -1)
    return (
        fragments.withColumn("number", count_if(~col("begins_inside")).over(window))
        .groupBy(*partition_columns, "number")
        .agg(sort_array(collect_list(fragment)).alias("run"))
        .select(
            "file_path",
            *(
                first[name].alias(name)
                for name in ("split_start", "place", "begins_inside")
            ),
            last["ends_inside"].alias("ends_inside"),
            array_join("run.line_text", "\n").alias("line_text"),
        )
    )

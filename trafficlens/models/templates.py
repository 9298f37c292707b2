"""Template mining for URL paths and unparsed log lines.

Both first mask tokens that match known variable patterns, such as numbers, and count the masked
strings. They then use those frequencies to infer which remaining tokens are also variable.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trafficlens.execution import prepare_lookup_table, materialize
from trafficlens.functions.metrics import error_pct
from trafficlens.functions.requests import request_path
from trafficlens.functions.text import strip
from trafficlens.operators.parsing import UNPARSED, LogFormat, rejected_lines
from trafficlens.operators.traffic import COUNT_COLUMNS, count_traffic, merge_traffic

_SEGMENT_PATTERN = r"(?<![^/])(?:{})(?![^/.])"
_EXTENSION_PATTERN = r"(?<!\A)\.[A-Za-z][A-Za-z0-9]{0,5}\z"

# Patterns and their placeholders, applied in this order.
_PATH_MASKS = (
    (
        _SEGMENT_PATTERN.format(r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"),
        "{uuid}",
    ),
    (_SEGMENT_PATTERN.format(r"\d{4}-\d\d-\d\d"), "{date}"),
    (_SEGMENT_PATTERN.format(r"\d++"), "{id}"),
    (_SEGMENT_PATTERN.format(r"(?=[A-Fa-f]*+\d)\p{XDigit}{8,}+"), "{hex}"),
)
_LINE_MASKS = (
    (r"(?U)\s++", " "),
    (r"\[\d[^\[\]]*+", "[<time>"),
    (r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d[\d:.+Z-]*+", "<time>"),
    (
        r"(?<![\w.:])(?:(?:\p{XDigit}{0,4}:){2,7}[\p{XDigit}.]*+|\d{1,3}(?:\.[\d*]++){3})",
        "<ip>",
    ),
    (r"\A(?:\S++(?= \[<time>)|\d{1,3}\.[\d.*]*+\z)", "<ip>"),
    (r"(?:\\x\p{XDigit}{2})++", "<bytes>"),
    (r'(?<![^ "])/(?:[^ "]++|"(?=[^ ,}]))*+', "<url>"),
    (r"HTTP/[\d.]*+", "<protocol>"),
    (r'"(?:GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS|CONNECT|TRACE)\b', '"<METHOD>'),
    (r'"(?:get|head|post|put|patch|delete|options|connect|trace)\b', '"<method>'),
    (r'(?<![^ "])[^ "]{64,}+', "<junk>"),
    (r"(?<![\w.])[+-]?\d++(?:\.\d++)?|(?<= )-(?!\S)", "<n>"),
)


def learn_url_templates(
    requests: DataFrame, min_variants: int = 20, max_traffic_ratio: float = 5.0
) -> DataFrame:
    """Aggregate traffic and errors by endpoint ``template``, with a ``paths`` count and an example.

    Numbers, dates, UUIDs and hex IDs become placeholders. A segment also becomes ``{*}`` if at
    least ``min_variants`` values occur at its position between the same neighbours, unless it has
    over ``max_traffic_ratio`` times their mean traffic. File extensions are preserved.
    """
    path_traffic = count_traffic(requests, [request_path()])
    masked_path = _apply_masks(col("path"), _PATH_MASKS).alias("masked")
    shapes = merge_traffic(
        path_traffic,
        [masked_path],
        count("*").alias("paths"),
        F.min("path").alias("example_path"),
    )
    shapes = _with_shape_id(shapes.withColumn("words", split("masked", "/")))

    position, hits = col("place"), col("hits")
    extension = regexp_extract("word", _EXTENSION_PATTERN, 0)
    neighbours = [get("words", position + offset) for offset in (-1, 1)]
    context = xxhash64(position, size("words"), extension, *neighbours).alias("context")
    segments = _explode_words(shapes).select("shape", position, "word", hits, context)
    variable_contexts = (
        segments.groupBy("context")
        .agg(count_distinct("word").alias("variants"), avg(hits).alias("mean_hits"))
        .where(col("variants") >= min_variants)
    )
    variable_segments = segments.join(
        prepare_lookup_table(variable_contexts), "context"
    ).where(hits <= max_traffic_ratio * col("mean_hits"))

    def to_placeholder(word: Column) -> Column:
        return when(word == "", "").otherwise(
            concat(lit("{*}"), regexp_extract(word, _EXTENSION_PATTERN, 0))
        )

    templates = merge_traffic(
        _replace_words(shapes, variable_segments, to_placeholder),
        [array_join("words", "/").alias("template")],
        F.sum("paths").alias("paths"),
        F.min("example_path").alias("example_path"),
    )
    error_rates = (
        error_pct(col(f"cnt_{status}"), hits).alias(f"pct_{status}")
        for status in ("4xx", "5xx")
    )
    return templates.select(
        "template", "paths", "example_path", *COUNT_COLUMNS, *error_rates
    )


def learn_line_formats(
    lines: DataFrame, min_lines: int = 5, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Group unparsed lines by inferred ``format``, with a line count and the first example.

    Timestamps, IPs, URLs and numbers become placeholders, as does any run of words that each occur
    in fewer than ``min_lines`` unparsed lines. Each unparsed line belongs to exactly one format.
    """
    unparsed_lines = rejected_lines(lines, log_format).where(col("reason") == UNPARSED)
    masked_line = _apply_masks(strip(col("line_text")), _LINE_MASKS).alias("masked")
    shapes = unparsed_lines.groupBy(masked_line, "log_file").agg(
        count("*").alias("lines"), F.min(struct("line_id", "line_text")).alias("first")
    )
    shapes = _with_shape_id(shapes.withColumn("words", split("masked", " ")))

    words = _explode_words(shapes).select("shape", "place", "word", "lines")
    frequent_words = (
        words.drop("place")
        .distinct()
        .groupBy("word")
        .agg(F.sum("lines").alias("lines"))
        .where(col("lines") >= min_lines)
    )
    literal_words = words.where(~col("word").rlike(r"\A\z|<\w+>"))
    rare_words = literal_words.join(
        prepare_lookup_table(frequent_words), "word", "left_anti"
    )

    template = regexp_replace(array_join("words", " "), r"<\*>(?: <\*>)++", "<*>")
    return (
        _replace_words(shapes, rare_words, lambda word: lit("<*>"))
        .groupBy(
            when(col("masked") == "", "<blank>").otherwise(template).alias("format")
        )
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("log_file").alias("log_files"),
            F.min("first")["line_id"].alias("first_line_id"),
            F.min("first")["line_text"].alias("example"),
        )
    )


def _apply_masks(text: Column, masks: Sequence[tuple[str, str]]) -> Column:
    for pattern, placeholder in masks:
        text = regexp_replace(text, pattern, placeholder)
    return text


def _with_shape_id(shapes: DataFrame) -> DataFrame:
    return materialize(shapes.withColumn("shape", monotonically_increasing_id()))


def _explode_words(shapes: DataFrame) -> DataFrame:
    return shapes.select("*", posexplode("words").alias("place", "word"))


def _replace_words(
    shapes: DataFrame,
    variable_words: DataFrame,
    to_placeholder: Callable[[Column], Column],
) -> DataFrame:
    """Replace each shape's ``words`` with placeholders at the positions in ``variable_words``."""
    positions = variable_words.groupBy("shape").agg(
        collect_list("place").alias("places")
    )

    def replace_word(word: Column, position: Column) -> Column:
        return when(array_contains("places", position), to_placeholder(word)).otherwise(
            word
        )

    return shapes.join(positions, "shape", "left").withColumn(
        "words", transform("words", replace_word)
    )

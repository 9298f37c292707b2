"""Parse CSV text into records and cells.

Spark's CSV source maps the columns of all files in a scan by position, which silently swaps values
when headers differ in order. Cells parsed into an array can be mapped to each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = f"{_CELL}(?:,{_CELL})*+"


def csv_header(text: Column) -> Column:
    """Extract the first non-blank CSV record without parsing the rest."""
    return regexp_extract(text, rf"(?U)\A(?:\s*[\r\n])?({_RECORD})", 1)


def csv_records(text: Column) -> Column:
    """Split CSV text into non-blank records. A line break inside quotes does not end a record."""
    non_blank_start = r"(?<![^\r\n])(?=[\p{IsWhite_Space}&&[^\r\n]]*+[^\r\n])"
    return regexp_extract_all(
        text, lit(rf'{non_blank_start}(?:[^"\r\n]++(?!")|{_RECORD})'), 0
    )


def csv_cells(record: Column) -> Column:
    """Split a record into cells, removing quotes but preserving whitespace."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record that starts on this line continues on the next."""
    return line.contains('"') & line.rlike(rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z')


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A(?:"({_QUOTED_TEXT})"?)?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return concat(unescaped, regexp_extract(cell, pattern, 2))

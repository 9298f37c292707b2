"""String cleaning and numeric parsing.

Spark's casts are too permissive for reporting (``5d`` is 5.0, ``nan`` is a number), so each cast is
guarded by a regex. This also avoids the cost of an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    encode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL = r"\A[0-9]{1,15}(?:\.[0-9]+)?\z"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Unicode noncharacters that preserve an existing U+FFFD while invalid bytes are replaced with U+FFFD.
_PLACEHOLDER = "\ufdd0\ufdef\ufdd0"


def drop_invalid_bytes(text: Column) -> Column:
    """Remove bytes that are not part of a valid UTF-8 sequence."""
    replacement_char = lit("\N{REPLACEMENT CHARACTER}")
    placeholder = lit(_PLACEHOLDER)
    repaired = replace(
        make_valid_utf8(replace(text, replacement_char, placeholder)), replacement_char
    )
    return when(is_valid_utf8(text), text).otherwise(
        replace(repaired, placeholder, replacement_char)
    )


def drop_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    without_bom = substr(text.cast("binary"), lit(4)).cast("string")
    return when(text.startswith("\ufeff"), without_bom).otherwise(text)


def split_lines(text: Column, separator: str | None = None) -> Column:
    """Split text into lines, matching Spark's text source byte for byte.

    Without a ``separator``, LF, CRLF and a lone CR each end a line.
    """
    line_pattern = (
        f"([^{separator}]*){separator}?" if separator else r"([^\r\n]*)\r?\n?"
    )
    lines = regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), lit(rf"(?!\z){line_pattern}")
    )
    return transform(lines, lambda line: encode(line, "ISO-8859-1").cast("string"))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def matches_padded(text: Column, pattern: str) -> Column:
    """Return whether the whole text matches, ignoring leading and trailing whitespace."""
    return text.rlike(rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z")


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return matches_padded(text, "")


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def to_number(text: Column) -> Column:
    """Parse decimal text, optionally padded, as a finite double; null if invalid, never NaN."""
    return _parse_bounded_number(text, float("inf"))


def to_truncated(text: Column) -> Column:
    """Parse decimal text as a long, truncating toward zero; null if invalid or out of range."""
    return _parse_bounded_number(text, 2.0**63).cast("long")


def to_whole_number(text: Column) -> Column:
    """Parse a whole number (``7``, ``7.0``, ``7e2``) as a long; null for anything else."""
    number = _parse_bounded_number(text, 2.0**63)
    return coalesce(to_integer(strip(text)), when(number % 1 == 0, number.cast("long")))


def _parse_bounded_number(text: Column, magnitude_limit: float) -> Column:
    number = strip(text).try_cast("double")
    fast_path = when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    return fast_path.when(
        matches_padded(text, _DECIMAL) & (F.abs(number) < magnitude_limit), number
    )


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, brackets or backticks."""
    return col("`" + name.replace("`", "``") + "`")

"""String comparison and cleanup, consistent with the source servers' case-insensitive collations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n\x0b\x0c"
CRLF = "\r\n"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def folded(text: ColumnOrName) -> Column:
    """Normalize a name, path or code for comparison by lowercasing it and stripping trailing spaces."""
    return F.lower(F.rtrim(text))


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only strips spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return F.when(text != "", text)


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def replace_line_breaks(text: ColumnOrName) -> Column:
    """Replace each CR and each LF with a space."""
    return F.translate(text, CRLF, "  ")


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text equals any of the values, ignoring case and trailing spaces."""
    return folded(text).isin([value.rstrip(" ").lower() for value in values])


def build_alternation_regex(literals: Iterable[str]) -> str:
    """Build a Java regex that matches any of the literal strings."""
    return (
        "(?:"
        + "|".join(
            literal if literal.isalnum() else rf"\Q{literal}\E" for literal in literals
        )
        + ")"
    )


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring case."""
    return as_column(text).rlike("(?i)" + build_alternation_regex(substrings))


def lookup_label(
    code: ColumnOrName, labels: Mapping[int, str] | Mapping[str, str]
) -> Column:
    """Return the label for a code, or null if the code is unmapped."""
    entries = (F.lit(part) for entry in labels.items() for part in entry)
    return F.try_element_at(F.create_map(*entries), as_column(code))

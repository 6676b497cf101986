"""Parse Windows paths and the package paths that job commands pass to the package runner."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.functions.text import (
    ColumnOrName,
    build_alternation_regex,
    as_column,
    folded,
    null_if_empty,
    trimmed,
)

SEPARATOR = "\\"


def file_name(path: ColumnOrName) -> Column:
    """Return the path component after the last backslash."""
    return F.substring_index(path, SEPARATOR, -1)


def folder_prefix(path: ColumnOrName) -> Column:
    """Return the path up to and including the last backslash, or null if there is none."""
    return null_if_empty(F.regexp_extract(path, r"(?s)\A.*\\", 0))


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path before the last backslash, or null if there is no backslash or the result is empty."""
    return null_if_empty(F.regexp_extract(path, r"(?s)\A(.*)\\", 1))


def ancestor_folders(path: ColumnOrName) -> Column:
    """Return all ancestor folders of the path, so that containment can be checked with an equi-join."""
    depth = F.regexp_count(path, F.lit(r"\\"))
    return F.transform(
        F.array_repeat(path, depth),
        lambda full_path, level: F.call_function(
            "substring_index", full_path, F.lit(SEPARATOR), level + 1
        ),
    )


def extension(path: ColumnOrName) -> Column:
    """Return the normalized file extension without the dot, or an empty string if there is none."""
    return F.regexp_extract(folded(path), r"\.([^.\\]*)\z", 1)


def strip_extension(name: ColumnOrName) -> Column:
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def without_drive(path: ColumnOrName) -> Column:
    return F.regexp_replace(path, r"\A[A-Za-z]:\\", "")


def legacy_file_name(path: ColumnOrName) -> Column:
    """Build the flattened export file name for a package in the legacy store."""
    flat_name = F.regexp_replace(F.translate(path, SEPARATOR, "_"), r"\A_", "")
    return F.concat(trimmed(flat_name), F.lit(".dtsx"))


def first_switch(command: ColumnOrName, switches: Iterable[str]) -> Column:
    """Return the command's first matching switch followed by a space, uppercased, or null if there is none."""
    return null_if_empty(
        F.upper(
            F.regexp_extract(command, f"(?i)({build_alternation_regex(switches)}) ", 1)
        )
    )


def switch_argument(command: ColumnOrName, switches: Iterable[str]) -> Column:
    r"""Extract the unquoted argument of the command's first matching switch.

    Accepts ``"\"path\""``, ``"path"`` or ``path``. An empty argument or unclosed quote yields null.
    """

    def parse_argument(remainder: Column) -> Column:
        return (
            F.when(
                remainder.startswith('"\\"'),
                F.regexp_extract(remainder, r'(?s)\A"\\"(.*?)\\"', 1),
            )
            .when(
                remainder.startswith('"'),
                F.regexp_extract(remainder, r'\A"([^"]*)"', 1),
            )
            .otherwise(F.regexp_extract(remainder, r"\A\S*", 0))
        )

    remainder = F.regexp_extract(
        as_column(command), f"(?is){build_alternation_regex(switches)} ++(.*)", 1
    )
    return let(remainder, lambda bound: null_if_empty(parse_argument(bound)))

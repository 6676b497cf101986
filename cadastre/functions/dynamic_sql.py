"""Extract the dynamic SQL executed by a T-SQL script, in time roughly linear in the script's length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.functions.sql_text import (
    COMMENT,
    IDENTIFIER,
    LINE_COMMENT,
    LITERAL,
    UNKNOWN_PLACEHOLDER,
)
from cadastre.functions.text import ColumnOrName, as_column

# Match everything up to and including the first nested comment.
COMMENT_START = r"/\*(?:[^/*]++|/(?!\*)|\*(?!/))*+"
FLAT_TEXT = rf"(?:{LINE_COMMENT}|{COMMENT_START}\*/|{LITERAL}|{IDENTIFIER}|(?!/\*).)*+"
NESTED_COMMENT = rf"(?s)\A({FLAT_TEXT}(?:{COMMENT_START}(?=/\*))++){COMMENT_START}\*/"

# An *event* is a concatenation of literals and other operands that is assigned to a variable or executed.
EXECUTE = r"(?:\bexec(?:ute)?\s*+\(|\bsp_executesql\]?(?:\s*+@\w++\s*+=)?+)\s*+"
DECLARED_TYPE = r"(?:\s++as\b)?+(?:\s++[\w\[\]]++(?:\s*+\([\w\s]*+\))?+)?+"
ASSIGNMENT = rf"@\w++{DECLARED_TYPE}\s*+\+?=\s*+(?![\w.]*sp_executesql)"
CONCAT_OPERAND = (
    rf"(?:{LITERAL}|[\w@.]++(?:\s*+\((?:{LITERAL}|[^()']++|\([^()]*+\))*+\))?)"
)
ASSIGNMENT_OR_EXECUTE = rf"(?si){COMMENT}|((?:{ASSIGNMENT}|{EXECUTE}){CONCAT_OPERAND}(?:\s*+\+\s*+{CONCAT_OPERAND})*+)|{LITERAL}|{IDENTIFIER}"

# Markers in the concatenated variable histories: start of the next variable, reassignment, and execution.
NEXT_VARIABLE = "\x1d"
NEW_VALUE = "\x1e"
EXECUTED = "\x1c"


def expand_dynamic_sql(sql: ColumnOrName) -> Column:
    """Return the script with nested comments stripped, plus the dynamic SQL it executes at any nesting depth."""

    def expand_next_level(levels: Column, _: Column) -> Column:
        return F.array_append(
            levels,
            F.flatten(F.transform(F.element_at(levels, -1), _extract_executed_sql)),
        )

    # Escaping doubles the quotes at each level, which bounds the nesting depth.
    max_depth = F.ceil(F.log2(F.length(sql) + 1)).cast("int")
    initial_levels = F.array(F.array(_strip_nested_comments(as_column(sql)))).cast(
        "array<array<string>>"
    )
    return F.flatten(
        F.aggregate(
            F.array_repeat(F.lit(0), max_depth), initial_levels, expand_next_level
        )
    )


def _extract_executed_sql(script: Column) -> Column:
    """Return every value of each executed variable. Events are sorted by variable to concatenate their fragments."""

    def build_histories(events: Column) -> Column:
        def mark_variable_boundary(event: Column, place: Column) -> Column:
            is_new_variable = event["variable"] != F.get(events, place - 1)["variable"]
            return F.concat_ws(
                "", F.when(is_new_variable, NEXT_VARIABLE), event["piece"]
            )

        return F.split(
            F.array_join(F.transform(events, mark_variable_boundary), ""), NEXT_VARIABLE
        )

    events = F.sort_array(
        F.transform(
            F.array_remove(
                F.regexp_extract_all(script, F.lit(ASSIGNMENT_OR_EXECUTE)), ""
            ),
            _parse_event,
        )
    )
    executed_histories = F.filter(
        let(events, build_histories), lambda history: history.contains(EXECUTED)
    )
    values = F.array_remove(
        F.split(
            F.replace(F.array_join(executed_histories, NEW_VALUE), F.lit(EXECUTED)),
            NEW_VALUE,
        ),
        "",
    )
    return F.when(
        script.rlike(f"(?i){EXECUTE}"), F.transform(values, _strip_nested_comments)
    ).otherwise(F.array())


def _parse_event(text: Column, place: Column) -> Column:
    """Parse an event into its ``variable`` (empty for an executed literal) and the ``piece`` added to its history."""

    def build_event(variable: Column) -> Column:
        def to_fragment(operand: Column, index: Column) -> Column:
            starts_new_value = (index == 0) & ~text.rlike(r"\A@\w++\s*+\+=")
            fragment = F.concat_ws(
                "", F.when(starts_new_value, NEW_VALUE), _unquote_operand(operand)
            )
            return F.when((index > 0) | (F.lower(operand) != variable), fragment)

        expression = F.regexp_replace(text, rf"(?si)\A(?:{ASSIGNMENT}|{EXECUTE})", "")
        fragments = F.transform(
            F.regexp_extract_all(expression, F.lit(f"(?si){CONCAT_OPERAND}"), 0),
            to_fragment,
        )
        history_entry = F.concat_ws(
            "", fragments, F.when(~text.startswith("@"), EXECUTED)
        )
        return F.struct(
            variable.alias("variable"),
            place.alias("place"),
            history_entry.alias("piece"),
        )

    return let(
        F.lower(F.regexp_extract(text, rf"(?i)\A(?:{EXECUTE})?+(@\w++)", 1)),
        build_event,
    )


def _unquote_operand(operand: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(operand, r"(?i)\AN?'|'\z", ""), F.lit("'" * 2), F.lit("'")
    )
    is_whitespace_char = operand.rlike(r"(?i)\An?char\s*\(\s*(9|10|13)\s*\)")
    return (
        F.when(operand.rlike(r"(?i)\AN?'"), unquoted)
        .when(is_whitespace_char, "\n")
        .otherwise(UNKNOWN_PLACEHOLDER)
    )


def _strip_nested_comments(sql: Column) -> Column:
    def flatten_comments(text: Column) -> Column:
        comment_count = F.regexp_count(text, F.lit(r"/\*"))
        passes = F.array_repeat(
            F.lit(0),
            F.when(
                (comment_count > 1) & text.rlike(NESTED_COMMENT), comment_count
            ).otherwise(0),
        )
        return F.aggregate(
            passes, text, lambda acc, _: F.regexp_replace(acc, NESTED_COMMENT, "$1 ")
        )

    return let(sql, flatten_comments)

"""Strictly typed access to flat JSON records, using Spark's built-in JSON parser.

``from_json`` is too permissive for validation: it coerces ``5`` to the string "5", ignores content
after the first value and keeps the last of any duplicate keys. This module works around each case:

* every string literal is prefixed with a one-letter tag before parsing, to distinguish types;
* the record is wrapped in an array with an untagged end marker, which is the second element
  only if the record is exactly one value;
* fields are parsed into a map, where a lookup returns the first of any duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType

from cadastre.functions.evaluation import let
from cadastre.functions.text import ColumnOrName

# No non-string JSON value starts with this letter.
STRING_TAG = "s"
STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
END_MARKER = "end"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_record(text: ColumnOrName) -> Column:
    """Parse a record for the ``*_field`` functions. Return null unless the text is a single valid JSON object."""
    tagged = F.regexp_replace(text, STRING_LITERAL, f'"{STRING_TAG}$1')
    wrapped = F.concat(F.lit("["), tagged, F.lit(f',{{"{END_MARKER}":0}}]'))
    return let(
        F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS),
        lambda values: F.when(
            F.get(values, 1)[END_MARKER].isNotNull(), F.get(values, 0)
        ),
    )


def string_field(record: Column, key: str) -> Column:
    """Return a string field, or null if it is missing or has another type."""
    return _strip_string_tag(record[STRING_TAG + key])


def integer_field(record: Column, key: str) -> Column:
    """Return a 64-bit integer field, or null if it is missing, overflows or has another type."""
    return primitive_field(record, key, LongType())


def primitive_field(record: Column, key: str, data_type: DataType) -> Column:
    """Return a boolean or integer field, or null if it is missing or does not fit ``data_type``."""
    value = record[STRING_TAG + key]
    return F.when(
        value.isin("true", "false") == isinstance(data_type, BooleanType),
        value.try_cast(data_type),
    )


def string_list_field(record: Column, key: str) -> Column:
    """Return an array field with non-string elements set to null, or null if it is not an array."""
    return F.transform(
        F.from_json(record[STRING_TAG + key], "array<string>"), _strip_string_tag
    )


def _strip_string_tag(value: Column) -> Column:
    return F.when(
        value.startswith(STRING_TAG), F.substr(value, F.lit(len(STRING_TAG) + 1))
    )

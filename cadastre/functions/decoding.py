"""Decode bytes to text within the JVM, tolerating malformed input."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.text import ColumnOrName, as_column


def has_text(content: ColumnOrName) -> Column:
    """Check for content beyond a byte order mark (BOM), without the cost of decoding."""
    content = as_column(content)
    empty_values = (b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    return content.isNotNull() & ~content.isin(*empty_values)


def decoded(content: ColumnOrName) -> Column:
    """Decode file content as UTF-16 if it starts with a UTF-16 BOM, otherwise as UTF-8.

    The BOM is stripped and each invalid sequence is replaced with U+FFFD.
    """
    content = as_column(content)

    def has_bom(bom: bytes) -> Column:
        return F.substring(content, 1, len(bom)) == F.lit(bom)

    def strip_bom(bom: bytes) -> Column:
        return F.substr(content, F.lit(len(bom) + 1))

    return (
        F.when(
            has_bom(codecs.BOM_UTF16_LE),
            _decode_utf16(strip_bom(codecs.BOM_UTF16_LE), "UTF-16LE"),
        )
        .when(
            has_bom(codecs.BOM_UTF16_BE),
            _decode_utf16(strip_bom(codecs.BOM_UTF16_BE), "UTF-16BE"),
        )
        .when(has_bom(codecs.BOM_UTF8), _decode_utf8(strip_bom(codecs.BOM_UTF8)))
        .otherwise(_decode_utf8(content))
    )


def from_base64(text: Column) -> Column:
    """Decode base64 to UTF-8 text, ignoring whitespace. Return null if it is invalid or incorrectly padded."""
    stripped = F.regexp_replace(text, r"\s+", "")
    is_valid = stripped.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        F.octet_length(stripped) % 4 == 0
    )
    return F.when(is_valid, _decode_utf8(F.unbase64(stripped)))


def _decode_utf8(content: Column) -> Column:
    return F.make_valid_utf8(content.cast("string"))


def _decode_utf16(content: Column, charset: str) -> Column:
    """Decode UTF-16, first replacing lone surrogates and truncated code units, which make Spark's ``decode`` raise.

    The repair runs on the hex encoding, where a code unit is four digits. Each match skips a run
    of valid units and replaces the invalid unit or truncated tail that follows. Most files
    contain no possible surrogate bytes and skip the repair.
    """
    unit_template = "..{}" if charset == "UTF-16LE" else "{}.."
    non_surrogate = unit_template.format("(?!D[89A-F])..")
    high_surrogate = unit_template.format("D[89AB]")
    low_surrogate = unit_template.format("D[C-F]")
    malformed_pattern = rf"\G(?<valid>(?:{non_surrogate}|{high_surrogate}{low_surrogate})*+)(?:{high_surrogate}..\z|.{{2,4}})"
    replacement = "${valid}" + "�".encode(charset).hex()
    repaired_hex = F.regexp_replace(F.hex(content), malformed_pattern, replacement)
    can_skip_repair = (F.length(content) % 2 == 0) & ~F.decode(
        content, "ISO-8859-1"
    ).rlike(r"[\xD8-\xDF]")
    return F.decode(
        F.when(can_skip_repair, content).otherwise(F.unhex(repaired_hex)), charset
    )

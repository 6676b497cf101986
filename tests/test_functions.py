"""Tests for column expressions. All credentials and malformed bytes are synthetic test data."""

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cadastre.functions import json_records, paths
from cadastre.functions.decoding import decoded, from_base64, has_text
from cadastre.functions.numbers import floor_to, pages_to_mb, two_places
from cadastre.functions.redaction import (
    MASKED,
    STRICT_RULES,
    mask_if_sensitive,
    redacted,
)
from cadastre.functions.text import contains_any, folded, trimmed
from tests.brute_force.packages import decode, redact


def evaluate(spark, function, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_cases(spark, function, cases, value_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, value_type))) == cases


def random_concatenations(parts, count, separator):
    rng = random.Random(1)
    return [
        separator.join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(count)
    ]


def test_case_folding_preserves_accents_and_leading_spaces(spark):
    assert_cases(spark, folded, {" AÑO  ": " año", "a\t": "a\t", None: None})


def test_trimming_removes_only_ascii_whitespace(spark):
    assert_cases(
        spark, trimmed, {"\t\r\n a b\v\f": "a b", "\u00a0a": "\u00a0a", " ": ""}
    )


def test_contains_any_matches_literal_substrings(spark):
    assert_cases(
        spark,
        lambda text: contains_any(text, [".ispac", "a+b"]),
        {"X.ISPAC": True, "xispac": False, "A+B": True},
    )


def test_standard_redaction(spark):
    cases = {
        "Server=a;PWD = x y;Db=b": "Server=a;PWD=***REDACTED***;Db=b",
        'Password="x"': 'Password="***REDACTED***"',
        "Password=;": "Password=;",
        "my_token=x;Db=b next": "my_token=***REDACTED*** next",
        '<a Token="x"/>': "<a Token=***REDACTED***",
        'password = "x"': 'password=***REDACTED***"x"',
        None: None,
    }
    assert_cases(spark, redacted, cases)


def test_strict_redaction_also_covers_quoted_values(spark):
    cases = {
        'password = "x"': 'password="***REDACTED***"',
        'token="x y" z': "token=***REDACTED*** z",
    }
    assert_cases(spark, lambda text: redacted(text, STRICT_RULES), cases)


def test_redaction_matches_python_reference_on_random_text(spark):
    texts = random_concatenations(
        [
            "Pwd",
            "secret",
            "API_KEY",
            "=",
            " ",
            '"',
            ";",
            "\n",
            "\v",
            "\u2003",
            "$1\\",
            "é",
        ],
        3000,
        "",
    )
    assert evaluate(spark, redacted, texts) == [redact(text) for text in texts]


def test_value_is_masked_only_when_sensitive_flag_is_true(spark):
    long_value = F.lit("😀" * 4001)
    assert_cases(
        spark,
        lambda flag: mask_if_sensitive(long_value, flag),
        {True: MASKED, False: "😀" * 4000, None: "😀" * 4000},
        "boolean",
    )


def test_decoding_matches_python_reference_on_malformed_bytes(spark):
    payloads = random_concatenations(
        [
            bytes([byte])
            for byte in b"A\x00\x80\xa0\xbf\xc3\xd8\xdb\xdc\xdf\xe0\xed\xf0\xf4"
        ],
        1500,
        b"",
    )
    contents = [
        bom + payload
        for payload in payloads
        for bom in (b"", b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff")
    ]

    assert evaluate(spark, decoded, contents, "binary") == [
        decode(content) for content in contents
    ]
    assert evaluate(spark, has_text, contents, "binary") == [
        decode(content) != "" for content in contents
    ]


def test_long_utf16_text_is_decoded_without_truncation(spark):
    text = "a😀" * 500_000
    assert evaluate(spark, decoded, [text.encode("utf-16") + b"\x00"], "binary") == [
        text + "\ufffd"
    ]


def test_base64_must_be_correctly_padded(spark):
    assert_cases(
        spark,
        from_base64,
        {"YW\r\nI=": "ab", "YWI": None, "Y===": None, "YW-=": None, "/w==": "\ufffd"},
    )


def test_switch_arguments(spark):
    cases = {
        r'run /file   "C:\a b\x.dtsx" /X86': r"C:\a b\x.dtsx",
        r'/FILE "\"C:\a b\x.dtsx\"" /X86': r"C:\a b\x.dtsx",
        "/FILE C:\\x.dtsx\t/X86": r"C:\x.dtsx",
        r'/FILE "C:\unclosed': None,
        r'/FILE "\"C:\unclosed" /FILE b': None,
        '/FILE "" /FILE b': None,
        "/FILE ": None,
        "/FILES x": None,
    }
    assert_cases(
        spark, lambda command: paths.switch_argument(command, ["/FILE"]), cases
    )


def test_path_parts(spark):
    assert_cases(
        spark,
        paths.ancestor_folders,
        {r"C:\a\b.dtsx": ["C:", r"C:\a"], r"\\h\f": ["", "\\", r"\\h"], "f": []},
    )
    assert_cases(
        spark, paths.parent_folder, {"C:\\a\\": r"C:\a", r"\a": None, "a": None}
    )
    assert_cases(spark, paths.extension, {r"C:\a.b\X.DTSX ": "dtsx", r"C:\a.b\x": ""})
    assert_cases(spark, paths.without_drive, {r"d:\a\b": r"a\b", r"\\h\a": r"\\h\a"})
    assert_cases(
        spark, paths.legacy_file_name, {r"\_a ": "_a.dtsx", r"a\b": "a_b.dtsx"}
    )


def test_rounding_and_page_size_conversion(spark):
    assert_cases(
        spark,
        two_places,
        {
            1.005: Decimal("1.01"),
            -2.675: Decimal("-2.68"),
            1e16: None,
            float("inf"): None,
        },
        "double",
    )
    assert_cases(
        spark,
        lambda pages: two_places(pages_to_mb(pages)),
        {16: Decimal("0.13"), 2**63 - 1: None},
        "bigint",
    )
    assert_cases(
        spark, lambda number: floor_to(number, 10), {-1: -10, 19: 10}, "bigint"
    )


def test_json_record_must_be_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": 1, "b": 2}]}\n', '{"end": "\\"}"}']
    invalid = [
        None,
        "",
        "null",
        "5",
        "[{}]",
        "{} x",
        "{}]",
        "{},{}",
        '{},{"end":0}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(
        spark, lambda text: json_records.parse_json_record(text).isNotNull(), cases
    )


def test_json_fields_are_null_on_type_mismatch_and_use_first_duplicate_key(spark):
    def make_extractor(get_field):
        return lambda value: get_field(
            json_records.parse_json_record(
                F.format_string('{"K": 1, "k": %s, "k": "2"}', value)
            ),
            "k",
        )

    special_chars = 'a "quoted" \\ s\u00e9\n'
    assert_cases(
        spark,
        make_extractor(json_records.string_field),
        {json.dumps(special_chars): special_chars, '""': "", "5": None, "null": None},
    )
    integer_cases = {
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        '"7"': None,
        "7.0": None,
        "true": None,
    }
    assert_cases(spark, make_extractor(json_records.integer_field), integer_cases)
    assert_cases(
        spark,
        make_extractor(json_records.string_list_field),
        {'["a", 1, null]': ["a", None, None], '"[]"': None, "{}": None},
    )

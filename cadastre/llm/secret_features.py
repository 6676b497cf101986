"""Candidate extraction and feature engineering for secret detection, using only native Spark expressions.

A *finding* is a row with a ``value``, the text ``before`` and ``after`` it, and the ``path`` of its document.
Nulls in these columns are treated as empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.llm.additive import select_most_frequent
from cadastre.llm.documents import DOC, doc_key
from cadastre.operators.skew import join_aggregate, broadcast_if_small
from cadastre.sinks.scratch import materialize, materialize_and_count

# Candidate patterns, as (prefix, value) regex pairs. Unquoted patterns match a URL password, any assigned value, and
# any long run of characters typical of keys. Enclosed patterns end at a quote, a closing tag or a PEM footer.
ASSIGNMENT = r"[=:]=?+[ \t]*+"
URL_USER = r"://[^\s/:@]*+:"
UNQUOTED_PATTERNS = (
    (URL_USER, r"[^\s/]+(?=@)"),
    (rf"""{ASSIGNMENT}["']?""", r"""(?!//)[^\s"',;<>]++"""),
    ("", r"""(?<![\w+/-])[\w+/-]{16,}+(?:==?(?![\w"']))?"""),
)
ENCLOSED_PATTERNS = (
    (f'{ASSIGNMENT}"', r'(?:[^"\\\r\n]++|\\.)++(?=")'),
    (f"{ASSIGNMENT}'", r"(?:[^'\\\r\n]++|\\.)++(?=')"),
    (r"<\w[^<>]*+>", r"[^<\r\n]++(?=</)"),
    (r"-----BEGIN [A-Z0-9 ]++-----\s*+", r"(?:[^-\s]++|\s++(?!-----)|-(?!----))++"),
)
CONTEXT_CHARACTERS = 48

# An unbounded dictionary would cover any string. Words over the length limit are covered by their substrings.
DICTIONARY_SIZE = 20_000
SHORTEST_WORD, LONGEST_WORD = 3, 12

# Context keywords that suggest a credential, and those that suggest an identifier or a digest.
CREDENTIAL_WORDS = "passw|passphrase|pwd|secret|token|key|auth|bearer|credential"
IDENTIFIER_WORDS = r"sha\d|md5|hash|digest|checksum|integrity|commit|revision|etag|uuid|(\b|_)id\b|order|version|number"
# Common placeholders for secrets.
PLACEHOLDERS = r"example|sample|dummy|changeme|your[_-]|placeholder|redacted|xxxx|\*\*\*\*|\$\{|\{\{|%\("
# Key prefixes of widely used services.
ISSUER_PREFIXES = (
    "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)"
)
# Path patterns for examples, configuration files and generated files.
EXAMPLE_PATHS = r"test|spec|example|sample|fixture|mock|docs?/|readme|\.md$"
SETTING_PATHS = (
    r"config|setting|secret|credential|deploy|\.(env|ini|ya?ml|properties|toml)$"
)
GENERATED_PATHS = r"lock|vendor|node_modules|\.min\.|\.(sum|log|map)$"


def extract_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Extract the findings for each ``doc`` and path, with ``start`` and ``end`` as UTF-8 byte offsets.

    Unquoted and enclosed patterns are matched separately and may overlap, so a benign quoted string cannot hide a key.
    """
    scans = F.array(
        _match_candidates(UNQUOTED_PATTERNS), _match_candidates(ENCLOSED_PATTERNS)
    )
    return (
        docs.select(doc_key(), F.coalesce(path, F.lit("")).alias("path"), "text")
        .select(DOC, "path", F.posexplode(scans).alias("scan", "found"))
        .select(DOC, "path", "scan", F.inline("found"))
        .repartition(DOC)
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(DOC, "path", "scan").orderBy("number")
            ),
        )
        .groupBy(
            DOC, "path", (F.col("end") - F.octet_length("value")).alias("start"), "end"
        )
        .agg(F.min_by(F.struct("before", "value", "after"), "scan").alias("finding"))
        .select(DOC, "path", "start", "end", "finding.*")
    )


def _match_candidates(patterns: tuple[tuple[str, str], ...]) -> Column:
    """Return the numbered matches in ``text``. ``advance`` is the byte distance between consecutive match ends."""
    pattern = "|".join(prefix + value for prefix, value in patterns)
    prefix_pattern = "|".join(prefix for prefix, _ in patterns if prefix)

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(match: Column, i: Column) -> Column:
            prefix = F.regexp_extract(match, rf"\A(?:{prefix_pattern})", 0)
            before = F.regexp_replace(
                F.concat_ws("", F.get(matches, i - 1), gaps[i], prefix), r"\s\s++", " "
            )
            return F.struct(
                i.alias("number"),
                (F.octet_length(gaps[i]) + F.octet_length(match)).alias("advance"),
                F.right(before, F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.substr(match, F.length(prefix) + 1).alias("value"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            )

        return F.transform(matches, build_candidate)

    return let(
        F.regexp_extract_all("text", F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.split("text", pattern), lambda gaps: build_candidates(matches, gaps)),
        ),
    )


def build_corpus_dictionary(
    docs: DataFrame, max_size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Return up to ``max_size`` words with the highest document frequency, in a ``word`` column.

    Words are lowercased runs of ASCII letters. Words of similar frequency are included or excluded together.
    """
    tokens = F.regexp_extract_all(
        F.lower("text"), F.lit(f"[a-z]{{{SHORTEST_WORD},}}"), 0
    )
    words = docs.select(F.explode(F.array_distinct(tokens)).alias("unit")).filter(
        F.length("unit") <= LONGEST_WORD
    )
    counts = materialize(words.groupBy("unit").count().filter("count > 1"))
    return select_most_frequent(counts, max_size).select(F.col("unit").alias("word"))


def with_features(
    findings: DataFrame, dictionary: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the findings with numeric feature columns added, and the names of those columns."""
    findings = findings.fillna("", ["path", "before", "value", "after"]).withColumn(
        "value_hash", F.xxhash64("value")
    )
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")
    path = F.lower("path")

    def normalize_by_length(count: Column) -> Column:
        return count / F.greatest(F.length(value), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return normalize_by_length(F.regexp_count(value, F.lit(pattern)))

    features = {
        "length": F.length(value),
        "class_changes": match_rate("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "letter_digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "consonant_pairs": match_rate("(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])"),
        "doubled_characters": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[-_/.]"),
        "spaces": match_rate(" "),
        "is_hexadecimal": value.rlike(r"^\p{XDigit}+$"),
        "has_issuer_prefix": value.rlike(ISSUER_PREFIXES),
        "has_placeholder": F.lower(value).rlike(PLACEHOLDERS),
        "dictionary_coverage": normalize_by_length(F.zeroifnull("covered")),
        "in_example_path": path.rlike(EXAMPLE_PATHS),
        "in_setting_path": path.rlike(SETTING_PATHS),
        "in_generated_path": path.rlike(GENERATED_PATHS),
        "is_assigned": before.rlike(rf"""(?:{ASSIGNMENT}["']?|>)\z"""),
        "follows_url_user": before.rlike(rf"{URL_USER}\z"),
        "in_url_query": before.rlike(r"[?&]\w+=\z"),
        "follows_private_header": before.rlike(r"private key[a-z ]*-----\s*\z"),
        "follows_credential_word": before.rlike(rf"({CREDENTIAL_WORDS})\w*\W*\z"),
        "follows_identifier_word": before.rlike(rf"({IDENTIFIER_WORDS})\w*\W*\z"),
        "near_credential_word": before.rlike(CREDENTIAL_WORDS)
        | after.rlike(CREDENTIAL_WORDS),
        "near_identifier_word": before.rlike(IDENTIFIER_WORDS)
        | after.rlike(IDENTIFIER_WORDS),
    }
    with_coverage = join_aggregate(
        findings,
        _compute_dictionary_coverage(findings, dictionary),
        ["value_hash"],
        "left",
    )
    return with_coverage.withColumns(
        {name: expr.cast("double") for name, expr in features.items()}
    ), list(features)


def _compute_dictionary_coverage(
    findings: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count, per ``value_hash``, the letters of the value that are ``covered`` by any dictionary word.

    Runs of letters are split into chunks of at most 62, so the covered positions fit in a bigint bitmask.
    """
    run = F.col("run")
    start = F.col("start")
    length = F.col("length")
    runs = F.regexp_extract_all(
        F.lower("value"), F.lit(f"[a-z]{{{SHORTEST_WORD},62}}"), 0
    )
    words = broadcast_if_small(
        *materialize_and_count(dictionary.filter(F.length("word") <= LONGEST_WORD))
    )
    value_runs = (
        findings.select("value_hash", "value")
        .distinct()
        .select("value_hash", F.explode(runs).alias("run"))
    )
    coverage = (
        value_runs.select(run)
        .distinct()
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(run) - SHORTEST_WORD))
        )
        .withColumn(
            "length",
            F.explode(
                F.sequence(
                    F.lit(SHORTEST_WORD),
                    F.least(F.length(run) - start, F.lit(LONGEST_WORD)),
                )
            ),
        )
        .join(words, run.substr(start + 1, length) == F.lower("word"), "left_semi")
        .groupBy("run")
        .agg(
            F.bit_count(
                F.bit_or(F.expr("shiftleft(shiftleft(1L, length) - 1, start)"))
            ).alias("covered")
        )
    )
    return (
        join_aggregate(value_runs, coverage, ["run"])
        .groupBy("value_hash")
        .agg(F.sum("covered").alias("covered"))
    )

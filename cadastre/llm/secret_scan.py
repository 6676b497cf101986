"""Secret scanning with a random forest to filter out false positives. No Python code runs on the executors.

High-recall patterns generate candidates. The forest scores each one on its length, character
transitions, dictionary coverage, document path and surrounding keywords
(:mod:`cadastre.llm.secret_features`). It is trained on manually labelled findings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastre.llm.documents import DOC, annotate
from cadastre.llm.expressions import merge_spans, spans_or_empty, replace_spans, span
from cadastre.llm.forest import RandomForest
from cadastre.llm.secret_features import extract_candidates, with_features
from cadastre.sinks.scratch import materialize, materialize_and_count

MAX_LABELLED_FINDINGS = 20_000
MIN_PROBABILITY = 0.5
MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets using a trained ``forest`` and the ``dictionary`` its features depend on."""

    forest: RandomForest
    dictionary: DataFrame

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        dictionary: DataFrame,
        max_findings: int = MAX_LABELLED_FINDINGS,
    ) -> SecretScanner:
        """Train on findings with an ``is_secret`` label, dropping unlabelled rows and duplicates.

        With no training data, every candidate gets probability 0.5 and is therefore reported.

        Args:
            dictionary: a table of common words in a ``word`` column, such as the most frequent in the corpus.
            max_findings: maximum training set size; larger inputs are downsampled by hash.
        """
        columns = ["path", "before", "value", "after", "is_secret"]
        valid_findings, count = materialize_and_count(
            labelled.select(*columns).filter("is_secret IS NOT NULL").distinct()
        )
        # Downsample before the limit, so that the input to its final single task does not grow with the data.
        sample_key = F.pmod(F.xxhash64(*columns), F.lit(max(count, 1)))
        sample = materialize(
            valid_findings.filter(sample_key < max_findings)
            .orderBy(sample_key, *columns)
            .limit(max_findings)
        )
        dictionary = materialize(dictionary)
        return cls(
            RandomForest.fit(*with_features(sample, dictionary), "is_secret"),
            dictionary,
        )

    def judge(self, findings: DataFrame) -> DataFrame:
        """Score each finding, adding the ``probability`` that it is a secret."""
        packed = findings.select(
            F.struct("*").alias("finding"), "path", "before", "value", "after"
        )
        features, _ = with_features(packed, self.dictionary)
        scored = F.col("finding").withField("probability", self.forest.probability())
        return features.select(scored.alias("finding")).select("finding.*")

    def redact(
        self, docs: DataFrame, path: Column, min_probability: float = MIN_PROBABILITY
    ) -> DataFrame:
        """Mask the secrets in each row's ``text``, adding their spans as ``secrets`` and their count as ``n_secrets``.

        Spans are UTF-8 byte offsets into the original text. ``min_probability`` is inclusive, and a
        candidate in a duplicated document is masked if it reaches the threshold under any of its paths.
        Null or empty text is unchanged. See :mod:`cadastre.llm.documents` for duplicate rows and other
        columns. Note that candidates are written to scratch storage unmasked.

        Args:
            path: the document's origin, such as its file name or URL; may be null.
        """
        scored = self.judge(materialize(extract_candidates(docs, path)))
        is_secret = F.col("probability") >= min_probability
        # Filtering before the aggregation would make Catalyst inline the forest expression into the predicate.
        spans = merge_spans(
            F.collect_set(F.when(is_secret, span(F.col("start"), F.col("end"))))
        )
        spans_by_doc = materialize(
            scored.groupBy(DOC).agg(spans.alias("spans")).filter(F.size("spans") > 0)
        )
        secrets = spans_or_empty("spans")
        return annotate(
            docs,
            spans_by_doc,
            lambda text: {
                "text": replace_spans(text, secrets, MASK),
                "secrets": secrets,
                "n_secrets": F.size(secrets),
            },
        )

"""Query entry points that run the corpus operators given a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html), each as ``<table>.parquet``. Every query runs over its whole table.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm import fill_in_middle, quality, sharding, warc
from cadastre.llm.byte_bpe import ByteBpe
from cadastre.llm.context_tree import ContextTree
from cadastre.llm.decontamination import detect_contamination
from cadastre.llm.documents import DOC
from cadastre.llm.expressions import encode_utf8
from cadastre.llm.language_id import LanguageProfiles
from cadastre.llm.line_windows import remove_repeated_lines
from cadastre.llm.merkle_manifest import MerkleManifest
from cadastre.llm.passages import remove_repeated_passages
from cadastre.llm.positional_index import PositionalIndex
from cadastre.llm.secret_features import build_corpus_dictionary
from cadastre.llm.secret_scan import SecretScanner
from cadastre.llm.simhash import find_near_duplicate_groups
from cadastre.llm.unigram import UnigramModel
from cadastre.session import apply_defaults
from cadastre.sinks import scratch
from cadastre.sources.snapshot import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(table_path(data_dir, name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree weighting and word unigram models, holding out 10% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    unigram_model = UnigramModel.fit(docs.filter(~held_out))
    return (
        unigram_model.score(docs)
        .withColumnRenamed("score", "base_score")
        .join(
            ContextTree.fit(docs.filter(~held_out)).score(docs).dropDuplicates([DOC]),
            DOC,
        )
        .withColumn("doc_id", F.col("doc.doc_id"))
        .withColumns(
            {
                "held_out": held_out,
                "train_tokens": F.lit(unigram_model.total).cast("bigint"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize the matching items."""
    index = PositionalIndex.build(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def masked_documents(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Redact the secrets in each document and report their spans, using ``source`` as the document path.

    Args:
        labelled: training findings (path, before, value, after, is_secret); defaults to the ``findings`` table.
    """
    docs = read_table(spark, data_dir, "documents")
    scanner = SecretScanner.fit(
        labelled or read_table(spark, data_dir, "findings"),
        build_corpus_dictionary(docs),
    )
    redacted = scanner.redact(docs.select("doc_id", "text", "source"), F.col("source"))
    return redacted.select("doc_id", "n_secrets", "secrets", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the id of the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read back their metadata."""
    pages = read_table(spark, data_dir, "pages")
    chunks = warc.build_page_chunks(pages, datetime.now(UTC))
    segments = warc.write_archives(
        chunks, output_dir or scratch.new_scratch_path(spark, "archives"), in_order=True
    )
    id_type = pages.schema["page_id"].dataType
    return warc.resolve_records(warc.read_archives(segments)).select(
        F.col("headers")[warc.PAGE_ID_FIELD].cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_headers")[warc.PAGE_ID_FIELD].cast(id_type).alias("refers_to"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that are exact or near duplicates of earlier ones in the corpus."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc.doc_id", *metric_cols, "base_failed", "kept", "outliers"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sequences of three or more consecutive lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    tokenized = ByteBpe.load(rank_file).round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the example and the restored text."""
    examples = fill_in_middle.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    split_cols = F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars"
    return examples.select("doc_id", *split_cols, "output_sha256", "restored_sha256")


def document_proofs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of the documents and return each document's inclusion proof."""
    docs = read_table(spark, data_dir, "documents")
    return (
        MerkleManifest.build(
            docs, output_dir or scratch.new_scratch_path(spark, "manifest")
        )
        .proofs()
        .drop("note")
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 40,
) -> DataFrame:
    """Shuffle the documents into shards with balanced row counts, and read back each document's metadata."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, output_dir or scratch.new_scratch_path(spark, "shards"), n_shards
    ).select(
        "doc_id",
        sharding.record_size(F.col("text")).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership using a checksum of ``doc_id``, so splits are deterministic. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""A five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages but the last preserve their input columns, including arbitrary extra columns; the last
drops the extras. Empty input produces empty output. Other edge cases are documented by the operators in
:mod:`cadastre.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm.byte_bpe import ByteBpe
from cadastre.llm.decontamination import drop_contaminated
from cadastre.llm.language_id import LanguageProfiles
from cadastre.llm.line_windows import remove_repeated_lines
from cadastre.llm.positional_index import PositionalIndex
from cadastre.llm.queries import read_table
from cadastre.llm.simhash import drop_near_duplicates
from cadastre.sinks.scratch import materialize

# Executors retain the off-heap buffers of the largest Arrow batch they have sent, and later stages need that memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "4m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the corpus labels and drop documents that match no profile.

    Documents with null text or no letters are also dropped. A null label alone does not exclude a document.
    """
    _use_small_batches(spark)
    return LanguageProfiles.fit(docs).keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, update ``n_chars`` and drop documents left with no words as a result.

    Null and empty texts are unchanged. Duplicate rows are preserved and treated as one document.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string")).alias("rest")
    deduplicated_df = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    is_changed = F.col("n_removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("rest.n_chars"))
    updated_doc = (
        F.col("rest").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduplicated_df.filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(updated_doc.alias("whole"))
        .select("whole.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates using SimHash, keeping the row with the smallest id in each group.

    Texts that are null or contain no words all have a zero fingerprint, so they form one group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        PositionalIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether it round-trips. Null text is treated as empty."""
    _use_small_batches(spark)
    return (
        ByteBpe.load()
        .round_trip(docs.select("doc_id", "lang", "source", "text"))
        .withColumn("n_tokens", F.size("ids").cast("bigint"))
        .withColumn("round_trips", F.col("decoded") == F.coalesce("text", F.lit("")))
        .select("doc_id", "lang", "source", "n_tokens", "ids", "round_trips")
    )


def _use_small_batches(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch space.

    Stages that run Python set the Arrow batch size if it is not already configured. This is reverted on exit.
    """
    docs = read_table(spark, sf_dir, "documents")
    original_batch_size = spark.conf.get(ARROW_BATCH_SETTING, None)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        if not original_batch_size:
            spark.conf.unset(ARROW_BATCH_SETTING)
    return docs

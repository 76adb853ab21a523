"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from settlecast.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality
from settlecast.llm.queries import BYTE_BPE_FILE, read_table, tokenizer_path
from settlecast.operators.skew import fits_broadcast
from settlecast.sources.scratch import new_scratch_path
from settlecast.sources.storage import child


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including all empty ones, using label-calibrated thresholds."""
    thresholds = quality.calibrate(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, thresholds)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Null and blank texts are retained.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, comparing both current and original texts.

    Line deduplication reduces a near duplicate to just its modified lines, so the original texts
    in ``documents`` are compared as well. Texts without words never match.
    """
    duplicates_df = jaccard_join.find_prior_duplicates(
        docs, read_table(spark, sf_dir, "documents")
    )
    duplicates_df = duplicates_df.hint(
        "broadcast" if fits_broadcast(duplicates_df) else "merge"
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    return deduped_df.join(
        duplicates_df, deduped_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or excerpt. Texts without words are retained."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no token ids."""
    codec = byte_bpe.load_codec(tokenizer_path(BYTE_BPE_FILE))
    return byte_bpe.round_trip(docs.select("doc_id", "text"), codec).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, saving each result below ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(child(scratch_path, name))
        docs = spark.read.parquet(child(scratch_path, name))
    return docs

"""Queries that run each text operator over a full table, given ``(spark, data_dir)``.

The directory contains ``documents.parquet`` and, where needed, the ``labels``, ``benchmark`` and
``embeddings`` tables. Large outputs such as token ids are reduced to counts and digests so that
runs are easy to compare.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from settlecast.errors import InvalidSettingError
from settlecast.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_model,
    lexical_search,
    line_dedup,
    pii,
    quality,
    secret_scan,
    sharding,
    token_alignment,
    token_counts,
)
from settlecast.llm.expressions import format_spans
from settlecast.llm.pii_labelers import FIXED_PATTERNS
from settlecast.llm.tokenizer_pair import Tokenizer
from settlecast.sources.scratch import new_scratch_path
from settlecast.sources.storage import child

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CONTEXT_TOKENS = 2048

# One in five documents is held out from language model training, based on a checksum of its id.
N_FOLDS = 5
HELD_OUT_FOLD = 1

SHARD_TREE = sharding.ShardTree.even(n_regions=2, racks_per_region=4, shards_per_rack=5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidSettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's byte-level token count and digests of its token ids and decoded text."""
    codec = byte_bpe.load_codec(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return byte_bpe.round_trip(_texts(spark, data_dir), codec).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds the context window."""
    tokenizer = token_counts.load_tokenizer(
        tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a trigram model fitted on the training folds."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    docs = _texts(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = language_model.train_model(
        docs.where(~col("held_out")), new_scratch_path(spark)
    )
    return language_model.score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_texts(spark, data_dir), benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        _size("leaks").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.distance").alias("min_distance"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join.similarity_classes(_texts(spark, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    metadata = _texts(spark, data_dir).select(
        "doc_id",
        (_n_bytes() + 16).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        metadata, SHARD_TREE, ("doc_id", "text_crc32", "size")
    )
    return assigned.withColumn(
        "grown_shard", SHARD_TREE.grown().shard_of(col("doc_id"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's secret spans, with counts and a digest of the fixed-pattern matches."""
    docs = _texts(spark, data_dir)
    model = secret_scan.train_randomness_model(secret_scan.samples_from_corpus(docs))
    pattern_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.MODEL_KIND
    )
    summary_cols = _span_summary_columns(
        col("secrets"), pattern_spans, secret_scan.PATTERN_KINDS
    )
    return secret_scan.scan_secrets(docs, model).select("doc_id", *summary_cols)


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's cutoffs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    thresholds = quality.calibrate(docs, read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(docs, thresholds).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, and count each text's original and removed lines."""
    return line_dedup.dedup_lines(_texts(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's PII spans, with counts and a digest of the fixed-pattern matches."""
    docs = _texts(spark, data_dir)
    summary_cols = _span_summary_columns(
        col("pii"), F.filter("pii", lambda span: span.certain), FIXED_PATTERNS
    )
    return pii.find_pii(docs, pii.train_pii_model(docs)).select("doc_id", *summary_cols)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate links, component and keep flag."""
    return embedding_dedup.embedding_components(
        read_table(spark, data_dir, "embeddings")
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(_texts(spark, data_dir), benchmark)


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarise each text's alignment between two tokenizers and its links' corpus frequency."""
    a, b = (
        Tokenizer.load(tokenizer_path(name, tokenizer_dir)) for name in ALIGNED_FILES
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    output_cols = [*count_cols, "groups", "id_pairs"]
    aligned = token_alignment.align_tokens(_texts(spark, data_dir), a, b, output_cols)
    digest = sha2(nullif("groups", lit("")), 256)
    with_digest = aligned.withColumn("groups_sha256", coalesce(digest, lit("")))
    with_support = token_alignment.with_link_support(with_digest.drop("text", "groups"))
    return with_support.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def _span_summary_columns(
    spans: Column, pattern_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return _size(F.filter(pattern_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    digest = sha2(format_spans(pattern_spans), 256)
    return [
        *map(count_spans, kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long")


def _size(array: Column | str) -> Column:
    return size(array).cast("long")

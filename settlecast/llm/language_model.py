"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark counts every n-gram in the training texts, without sampling or pruning. The counts are stored
as sorted hash arrays in a shared folder and memory-mapped by workers. Only file names and totals
are collected to the driver. If the model's size is within ``MAPPED_BYTES_SETTING``, every worker
maps all of it and scoring takes one pass with no shuffle. Otherwise, lookups are routed to workers
that each map a few files. Both paths produce bit-identical scores.

A text is tokenized into words, with A-Z lowercased, followed by an end token. Out-of-vocabulary
words share one unknown token, whose probability comes from the uniform base distribution.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length, struct
from pyspark.sql.types import StructType

from settlecast.errors import InvalidSettingError, MissingInputError
from settlecast.functions.arithmetic import total
from settlecast.llm import ngram_counts
from settlecast.llm.hash_arrays import HashTable
from settlecast.llm.ngram_counts import BEGIN, NGRAM_WIDTH, WORD_WIDTH, CountTable
from settlecast.llm.routed_lookups import MESSAGE_SCHEMA, RoutedTable, serve_lookups
from settlecast.llm.tasks import sizes_to_offsets, sanitize_text, with_computed_columns
from settlecast.llm.words import hash_columns, sliding_windows
from settlecast.models.passes import make_table_builder
from settlecast.models.tasks import broadcast_per_worker
from settlecast.session import get_shuffle_partitions
from settlecast.sources.scratch import materialize
from settlecast.sources.storage import (
    child,
    qualify_path,
    read_text_file,
    get_size_bytes,
    write_text_file,
)

MANIFEST = "model.json"

MAPPED_BYTES_SETTING = "spark.settlecast.maxMappedModelBytes"
DEFAULT_MAPPED_BYTES = 32 * 2**30

TEXT_BYTES_PER_TASK = 32 * 2**20

_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"

LookUp = Callable[[np.ndarray], np.ndarray]

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a model's count tables. ``levels[k]`` holds the n-grams of order ``k + 1``."""

    folder: str
    n_texts: int
    words: CountTable
    levels: Sequence[CountTable] = ()

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return self.words.total + self.n_texts

    @property
    def n_distinct_tokens(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.words.count_of_counts) + (self.n_texts > 0)

    @property
    def tables(self) -> list[tuple[CountTable, int]]:
        """The word table followed by each n-gram table, paired with its number of count columns."""
        widths = [WORD_WIDTH, *[NGRAM_WIDTH] * (len(self.levels) - 1), 1]
        return list(zip((self.words, *self.levels), widths))

    @property
    def is_mounted(self) -> bool:
        """Whether executors can memory-map the files in place."""
        return urlparse(self.folder).scheme == "file"


def train_model(
    docs: DataFrame, path: str, order: int = 3, full_keys: bool = False
) -> NgramModel:
    """Train a model on all of ``docs``, including duplicates, and save it under ``path``.

    Every executor needs write access to ``path``. A model trained on no documents treats every
    token as unknown and assigns it probability 1.

    ``full_keys`` stores the full 64-bit hash of each n-gram. Without it, the model is about half
    the size, but one lookup in 300 million mistakes an unseen n-gram for a stored one.
    """
    if order < 1:
        raise InvalidSettingError("the order of an n-gram model is at least 1")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    folder = qualify_path(spark, child(path, f"counts-{uuid.uuid4().hex}"))
    n_texts, n_bytes = docs.agg(F.count("*"), total(octet_length("text"))).first()
    model = NgramModel(
        folder, n_texts, ngram_counts.count_words(texts, n_bytes, folder)
    )
    get_reader = _distribute_model(spark, model)
    key_type = np.uint64 if full_keys else np.uint32
    levels = ngram_counts.count_ngrams(
        texts, lambda: get_reader().tables[0], model.n_tokens, order, folder, key_type
    )
    model = replace(model, levels=levels)
    write_text_file(spark, child(path, MANIFEST), json.dumps(asdict(model)))
    return model


def load_model(spark: SparkSession, path: str) -> NgramModel:
    """Load the model most recently saved under ``path``."""
    manifest = read_text_file(spark, child(path, MANIFEST))
    if manifest is None:
        raise MissingInputError(f"there is no finished language model at {path}")
    metadata = json.loads(manifest)
    words, *levels = (
        CountTable(**table) for table in (metadata["words"], *metadata["levels"])
    )
    folder = qualify_path(spark, child(path, metadata["folder"].rpartition("/")[2]))
    return NgramModel(folder, metadata["n_texts"], words, levels)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add each text's ``score`` (log10 probability) and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and a baseline ``unigram_score``:
    the log10 probability under a unigram model with additive smoothing of 0.5.
    A null, empty or blank text is scored as just the end token.
    """
    spark = docs.sparkSession
    max_mapped_bytes = int(
        spark.conf.get(MAPPED_BYTES_SETTING, str(DEFAULT_MAPPED_BYTES))
    )
    if (
        not model.n_texts
        or get_size_bytes(spark, unquote(model.folder)) <= max_mapped_bytes
    ):
        get_reader = _distribute_model(spark, model)
        scored = with_computed_columns(
            docs,
            sanitize_text(),
            _SCORE_SCHEMA,
            lambda texts: get_reader().score(texts),
        )
    else:
        scored = _score_with_routed_lookups(docs, model)
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def compute_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    n = np.array(count_of_counts[:4], float)
    if n.all():
        counts = np.arange(1, 4)
        estimated = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimated > 0).all():
            return np.array([0, *estimated])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _score_batch(
    model: NgramModel, lookups: Sequence[LookUp], texts: pa.Array
) -> list[np.ndarray]:
    """Compute the ``_SCORE_SCHEMA`` columns for a batch, given one lookup per model table."""
    words = ngram_counts.tokenize_words(texts)
    counts, ids = lookups[0](words.spelling_hashes()).T
    n_tokens = words.counts() + 1
    n_known = words.sum_by_text(counts > 0).astype(np.int64) + (model.n_texts > 0)
    smoothed_total = model.n_tokens + 0.5 * (model.n_distinct_tokens + 1)
    end_log_prob = np.log10((model.n_texts + 0.5) / smoothed_total)
    unigram_score = (
        words.sum_by_text(np.log10((counts + 0.5) / smoothed_total)) + end_log_prob
    )
    stream = ngram_counts.token_stream(words, ids, len(model.levels))
    probs = _token_probabilities(model, lookups[1:], stream)
    score = np.add.reduceat(np.log10(probs), sizes_to_offsets(n_tokens)[:-1])
    return [n_tokens, n_known, unigram_score, score]


def _token_probabilities(
    model: NgramModel, lookups: Sequence[LookUp], stream: np.ndarray
) -> np.ndarray:
    """Compute token probabilities, interpolating each order in turn from a uniform base."""
    targets = np.flatnonzero(stream != BEGIN)
    probs = np.full(len(targets), 1 / (model.n_distinct_tokens + 1))
    n1, n2, *n3_plus = model.levels[0].count_of_counts
    contexts = np.array([[0, model.levels[0].total, n1, n2, sum(n3_plus)]])
    context_indices = np.zeros_like(targets)
    for context_len, (level, lookup) in enumerate(zip(model.levels, lookups)):
        discounts = compute_discounts(level.count_of_counts)
        totals = contexts[:, 1].take(context_indices)
        backoff = sum(contexts[:, 1 + n] * discounts[n] for n in (1, 2, 3)).take(
            context_indices
        )
        hashes = hash_columns(sliding_windows(stream, context_len + 1))
        # Unigrams repeat often enough that it pays to deduplicate them before the lookup.
        indices, hashes = (
            (np.arange(len(hashes)), hashes) if context_len else pd.factorize(hashes)
        )
        ngram_stats = lookup(hashes)
        count = ngram_stats[:, 0].take(indices.take(targets - context_len))
        discounted = count - discounts.take(count, mode="clip")
        np.divide(discounted + backoff * probs, totals, out=probs, where=totals > 0)
        contexts, context_indices = ngram_stats, indices.take(targets - context_len - 1)
    return probs


def _score_with_routed_lookups(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score blocks of texts using two rounds of routed lookups: words, then n-grams."""
    rows = _assign_blocks(docs)
    order = len(model.levels)
    (n_bytes,) = rows.agg(total(octet_length("text") + order)).first()
    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_bytes / TEXT_BYTES_PER_TASK),
    )
    count_tables = [table for table, _ in model.tables]
    routed = [
        RoutedTable(i, table.n_shards, width)
        for i, (table, width) in enumerate(model.tables)
    ]
    # Scoring tasks only need each table's totals, so drop the file names.
    words, *levels = (replace(table, files={}) for table in count_tables)
    model_stats = replace(model, words=words, levels=levels)
    schema = f"number long, {_SCORE_SCHEMA}"
    build_score_table = make_table_builder(schema)
    names = StructType.fromDDL(schema).names

    def request_words(block: pa.Table) -> pa.Table:
        hashes = ngram_counts.tokenize_words(
            _sorted_block_texts(block)
        ).spelling_hashes()
        return routed[0].requests(block["block"][0].as_py(), hashes)

    def request_ngrams(block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = ngram_counts.tokenize_words(_sorted_block_texts(block))
        block_id = block["block"][0].as_py()
        ids = routed[0].look_up(replies, tokens.spelling_hashes())[:, 1]
        stream = ngram_counts.token_stream(tokens, ids, order)
        return pa.concat_tables(
            table.requests(
                block_id, hash_columns(sliding_windows(stream, table.number))
            )
            for table in routed[1:]
        )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        scores = _score_batch(
            model_stats,
            [partial(table.look_up, replies) for table in routed],
            _sorted_block_texts(block),
        )
        return build_score_table(
            dict(zip(names, [np.sort(block["number"].to_numpy()), *scores]))
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, "block").groupBy("block")

    blocks = group_by_block(rows.drop("row"))
    tables = list(zip(routed, count_tables))
    requests = blocks.applyInArrow(request_words, MESSAGE_SCHEMA)
    word_replies = materialize(
        serve_lookups(requests, n_tasks, model.folder, tables[:1])
    )
    requests = blocks.cogroup(group_by_block(word_replies)).applyInArrow(
        request_ngrams, MESSAGE_SCHEMA
    )
    replies = serve_lookups(requests, n_tasks, model.folder, tables[1:]).union(
        word_replies
    )
    scored = materialize(
        blocks.cogroup(group_by_block(replies)).applyInArrow(score_block, schema)
    )
    return (
        rows.drop("text")
        .join(scored.hint("merge"), "number")
        .select("row.*", *names[1:])
    )


def _assign_blocks(docs: DataFrame) -> DataFrame:
    """Return checkpointed ``(row, text, block, number)`` rows, with a few MB of text per block."""
    block_ids: list[int] = []

    def assign_block_id(texts: pa.Array) -> list[np.ndarray]:
        block_ids.append(TaskContext.get().partitionId() << 32 | len(block_ids))
        return [np.full(len(texts), block_ids[-1])]

    unscored = docs.drop(*StructType.fromDDL(_SCORE_SCHEMA).names)
    rows = unscored.select(struct("*").alias("row"), sanitize_text().alias("text"))
    with_block_ids = with_computed_columns(
        rows, col("text"), "block long", assign_block_id
    )
    return materialize(
        with_block_ids.withColumn("number", monotonically_increasing_id())
    )


def _sorted_block_texts(block: pa.Table) -> pa.Array:
    """Return a block's texts in an order that is deterministic across shuffles."""
    return block.sort_by("number")["text"].combine_chunks()


class _ModelReader:
    """Worker-side reader that memory-maps all of a model's tables."""

    def __init__(self, model: NgramModel) -> None:
        self.model = model

    @cached_property
    def tables(self) -> list[HashTable]:
        return [
            table.mapped(self._folder(), width) for table, width in self.model.tables
        ]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        return _score_batch(self.model, [table.look_up for table in self.tables], texts)

    def _folder(self) -> str:
        if self.model.is_mounted:
            return unquote(urlparse(self.model.folder).path)
        return SparkFiles.getRootDirectory()


def _distribute_model(
    spark: SparkSession, model: NgramModel
) -> Callable[[], _ModelReader]:
    """Broadcast a reader. Remote files cannot be memory-mapped, so each executor downloads them."""
    if not model.is_mounted:
        for table in (model.words, *model.levels):
            for name in table.files.values():
                spark.sparkContext.addFile(child(model.folder, name))
    return broadcast_per_worker(spark, _ModelReader(model))

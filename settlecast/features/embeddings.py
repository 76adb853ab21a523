"""Dense embeddings of market titles from a pretrained sentence encoder.

The encoder stores one vector per WordPiece token. Each title is tokenized, and its embedding is the
L2-normalised mean of its token vectors. No fitting or shuffle is required.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from settlecast.errors import MalformedInputError
from settlecast.functions.text import title_words
from settlecast.models.tasks import as_list_array
from settlecast.sources.small import collect_small

# WordPiece markers for non-initial subwords and for words that cannot be tokenized.
CONTINUATION_PREFIX = "##"
UNKNOWN_TOKEN = "[UNK]"

MAX_VOCAB_SIZE = 250_000


@dataclass(frozen=True)
class TitleEncoder:
    """A WordPiece vocabulary that maps each token to a row of the ``vectors`` embedding matrix."""

    rows: Mapping[str, int]
    vectors: np.ndarray
    longest_piece: int

    @classmethod
    def from_table(cls, encoder_df: DataFrame) -> "TitleEncoder":
        """Load an encoder from a table of ``(piece, vector)`` rows."""
        embeddings = dict(
            collect_small(
                encoder_df.select("piece", "vector"), MAX_VOCAB_SIZE, "word pieces"
            )
        )
        if (
            UNKNOWN_TOKEN not in embeddings
            or len(set(map(len, embeddings.values()))) > 1
        ):
            raise MalformedInputError(
                f"an encoder needs {UNKNOWN_TOKEN} and vectors of one length"
            )
        vocab = {piece: index for index, piece in enumerate(embeddings)}
        return cls(
            vocab, np.array(list(embeddings.values())), max(map(len, embeddings))
        )

    def pieces(self, word: str) -> list[int]:
        """Return a word's token ids using greedy longest-match-first, without backtracking."""
        token_ids, start = [], 0
        while start < len(word):
            prefix = CONTINUATION_PREFIX if start else ""
            end = min(start + self.longest_piece, len(word))
            while end > start and prefix + word[start:end] not in self.rows:
                end -= 1
            if end == start:
                return [self.rows[UNKNOWN_TOKEN]]
            token_ids.append(self.rows[prefix + word[start:end]])
            start = end
        return token_ids

    def embed(self, word_lists: pa.ListArray) -> np.ndarray:
        """Return one unit vector per title, or a zero vector if its token vectors sum to zero."""
        words = word_lists.flatten().dictionary_encode()
        word_vectors = np.zeros((len(words.dictionary), self.vectors.shape[1]))
        for vector, word in zip(word_vectors, words.dictionary.to_pylist()):
            vector[:] = self.vectors[self.pieces(word)].sum(axis=0)
        n_titles = len(word_lists)
        word_ids = words.indices.to_numpy()
        title_ids = np.repeat(
            np.arange(n_titles), pc.list_value_length(word_lists).to_numpy()
        )
        sums = np.column_stack(
            [np.bincount(title_ids, col[word_ids], n_titles) for col in word_vectors.T]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return sums / np.where(norms > 0, norms, 1)


def embed_titles(markets: DataFrame, encoder: TitleEncoder) -> DataFrame:
    """Add a ``title_embedding`` column. Titles without words get a zero vector."""

    @arrow_udf("array<double>")
    def embed(word_lists: pa.Array) -> pa.Array:
        return as_list_array(encoder.embed(word_lists))

    return markets.withColumn("title_embedding", embed(title_words()))
